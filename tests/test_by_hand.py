"""Small logs whose results are worked out by hand (all values are made up)."""

from __future__ import annotations

import math
import os

import pytest

from adlens.operators import identity, reports
from tests.rows import make_log

WIN = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 1}


def priced(spark, *prices):
    return make_log(spark, [{"provincename": "P", "cityname": "C", "winprice": p, **WIN} for p in prices])


def test_region_requests_and_preview_order(spark):
    def asks(n, **keys):
        return [{"requestmode": 1, "processnode": 1, **keys}] * n
    log = make_log(spark, asks(1, provincename="b", cityname="x") + asks(1, provincename=None, cityname="y")
                   + asks(1, provincename="b", cityname=None) + asks(2, provincename="a", cityname="x")
                   + [{"requestmode": 1, "processnode": 3, "provincename": "a", "cityname": "x"}])
    got = {(r.provincename, r.cityname): (r.raw_requests, r.valid_requests, r.ad_requests)
           for r in reports.region_requests(log).collect()}
    assert got == {("b", "x"): (1, 0, 0), (None, "y"): (1, 0, 0), ("b", None): (1, 0, 0), ("a", "x"): (3, 1, 1)}
    top = [(r.provincename, r.cityname) for r in reports.report_region_preview(log, 3).collect()]
    assert top == [("a", "x"), (None, "y"), ("b", None)]


def test_group_keys_of_the_reports(spark):
    log = make_log(spark, [{"client": 1, "devicetype": 1, "networkmannerid": 1, "networkmannername": "4G",
                            "appname": "n", "appid": "i"}] * 2 + [{"client": 9, "devicetype": 9}])
    assert sorted(r.client for r in reports.report_os(log).collect()) == [1, 9]
    assert sorted(r.devicetype for r in reports.report_device_type(log).collect()) == [1, 9]
    assert sorted(r.networkmannerid for r in reports.report_network(log).collect()) == [0, 1]
    assert sorted((r.appname, r.appid) for r in reports.report_media(log).collect()) == [("", ""), ("n", "i")]


def test_identity_edges(spark):
    log = make_log(spark, [{"imei": "1", "idfa": "2"}, {"imei": "1", "idfa": "2"}, {"mac": "3"}, {}])
    got = sorted(tuple(r) for r in identity.identity_edges(log).select("src", "dst").collect() if r[0] != r[1])
    assert got == [("IM: 1", "ID: 2")]
