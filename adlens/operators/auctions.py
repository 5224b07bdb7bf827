"""What the auctions in the log tell about prices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.funnel import STANDARD_COUNTS
from adlens.operators.graph import checkpointed
from adlens.session import shared_dir


def rising_pools(rows: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int, int]]:
    """Neighbouring (price, bids, wins), by rising price, put together until the
    shares of wins rise.  Returns (first price, bids, wins, rows) of each pool."""
    pools: list[tuple[float, int, int, int]] = []
    for price, bids, wins in rows:
        size = 1
        while pools and pools[-1][2] * bids >= wins * pools[-1][1]:
            price, more_bids, more_wins, more = pools.pop()
            bids, wins, size = bids + more_bids, wins + more_wins, size + more
        pools.append((price, bids, wins, size))
    return pools


def _of(part: pd.DataFrame, price: str) -> Iterator[tuple[float, int, int]]:
    return zip(part[price].tolist(), part["bids"].tolist(), part["wins"].tolist())


def bid_landscape(log: DataFrame) -> DataFrame:
    """The chance to win at every price bid for an app: appid, bidprice, bids, wins
    and win_chance, which never falls with a rising price and fits the won and
    lost bids best (least squares).  Rows equal in sessionid count once; prices
    that are not finite are left out.

    The fit pools neighbouring prices whose shares of wins do not rise.  The order
    of pooling does not matter, so prices are first pooled within ranges of equal
    size, however many an app has.  What remains of an app rises, and n bids have no
    more than about n^(2/3) rising shares; these are pooled in one task.
    """
    shared_dir(log.sparkSession)
    price = F.col("bidprice")
    bids = (log.filter(STANDARD_COUNTS["bids"]).filter(F.abs(price) < float("inf"))
            .select("sessionid", "appid", "bidprice", F.expr(STANDARD_COUNTS["wins"]).alias("won"))
            .dropDuplicates(["sessionid"]))
    prices = checkpointed(bids.groupBy("appid", "bidprice").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if("won").alias("wins")))

    def pool_range(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, app in part.groupby("appid", dropna=False, sort=False):
                pools = rising_pools(_of(app, "bidprice"))
                yield app.assign(pool=[first for first, _, _, size in pools for _ in range(size)])

    def pool_app(app: pd.DataFrame) -> pd.DataFrame:
        app = app.sort_values("pool")
        chances = [wins / bids for _, bids, wins, size in rising_pools(_of(app, "pool")) for _ in range(size)]
        return pd.DataFrame({"app": app["appid"], "pool": app["pool"], "win_chance": chances})

    pooled = checkpointed(
        prices.repartitionByRange("appid", "bidprice").sortWithinPartitions("appid", "bidprice")
        .mapInPandas(pool_range, "appid string, bidprice double, bids long, wins long, pool double"))
    chances = (pooled.groupBy("appid", "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
               .groupBy("appid").applyInPandas(pool_app, "app string, pool double, win_chance double"))
    same = pooled["appid"].eqNullSafe(chances["app"]) & (pooled["pool"] == chances["pool"])
    return pooled.join(chances, same).select("appid", "bidprice", "bids", "wins", "win_chance")
