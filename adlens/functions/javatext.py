"""Text of a number as Java's Double.toString prints it.

The value is given exactly, as an integer numerator N and a power p meaning
N / 10^p (counts use p = 0; money sums use the decimal sum scaled to an
integer), or as a double that takes its place.  A double's shortest round-trip decimal equals the exact decimal
whenever that has at most 15 significant digits, so the digits come straight
from N.  Plain notation is used for 10^-3 <= |v| < 10^7 with at least one
digit after the point ('3.0', '1817.5'); other non-zero values use
'd.dddE<n>' ('1.0E7', '1.5E-4').  For values with more than 15 significant
digits, and for doubles, the digits are the fewest that give the nearest double
back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortest(d: Column) -> Column:
    """The fewest digits in scientific notation that cast back to ``d``."""
    tries = [F.format_string(f"%.{p}e", d) for p in range(14, 17)]
    return F.coalesce(*[F.when(t.cast("double") == d, t) for t in tries[:-1]], tries[-1])


def with_java_double_text(df: DataFrame, values: Mapping[str, tuple[str, int, str | None]]) -> DataFrame:
    """Add one text column per ``out -> (numerator column, power, double column)``.

    Where the double column is given and not NULL, its value is printed instead.
    The pieces of a value are computed in projections of their own, so each is
    evaluated once.
    """
    steps: list[dict[str, Column]] = [{}, {}, {}, {}]
    for out, (col, power, double) in values.items():
        n = F.col(col).cast("decimal(38,0)")
        given = F.col(double) if double else F.lit(None).cast("double")
        digits = F.regexp_replace(F.abs(n).cast("string"), "^0+", "")
        steps[0] |= {f"_{out}_n": n, f"_{out}_g": given, f"_{out}_d": digits}
        d = F.col(f"_{out}_d")
        s = F.regexp_replace(d, "0+$", "")
        nearest = F.concat(F.col(f"_{out}_n").cast("string"), F.lit(f"E-{power}")).cast("double")
        value = F.coalesce(F.col(f"_{out}_g"), F.when(F.length(s) > 15, nearest))
        steps[1] |= {f"_{out}_v": value, f"_{out}_t": F.when(value.isNotNull(), _shortest(F.abs(value)))}
        t = F.col(f"_{out}_t")
        steps[2] |= {
            f"_{out}_s": F.when(t.isNull(), s).otherwise(
                F.regexp_replace(F.regexp_replace(F.substring_index(t, "e", 1), r"\.", ""), "0+$", "")),
            f"_{out}_e": F.when(t.isNull(), F.length(d) - 1 - F.lit(power)).otherwise(
                F.substring_index(t, "e", -1).try_cast("int")).cast("int"),
            f"_{out}_k": F.coalesce(F.col(f"_{out}_v") < 0, F.col(f"_{out}_n") < 0)}
    for out in values:
        n, v, s, e = (F.col(f"_{out}_{x}") for x in "nvse")
        tail = F.substring(s, 2, 64)
        scientific = F.concat(F.substring(s, 1, 1), F.lit("."),
                              F.when(tail == "", F.lit("0")).otherwise(tail),
                              F.lit("E"), e.cast("string"))
        int_len = e + 1
        plain_big = F.when(F.length(s) <= int_len, F.concat(F.rpad(s, int_len, "0"), F.lit(".0"))).otherwise(
            F.concat(F.substring(s, F.lit(1), int_len), F.lit("."),
                     F.substring(s, int_len + 1, F.lit(64))))
        plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), s)
        plain = F.when(e >= 0, plain_big).otherwise(plain_small)
        sign = F.when(F.col(f"_{out}_k"), F.lit("-")).otherwise(F.lit(""))
        steps[3][out] = (F.when(v.isNull() & n.isNull(), F.lit(None).cast("string"))
                         .when(F.coalesce(v == 0, n == 0), F.lit("0.0"))
                         .when(F.isnan(v) | (F.abs(v) == float("inf")), v.cast("string"))
                         .otherwise(F.concat(sign, F.when((e >= -3) & (e < 7), plain).otherwise(scientific))))
    for step in steps:
        df = df.withColumns(step)
    return df.drop(*[name for step in steps[:3] for name in step])
