"""The 85-column typed ad log, in file order."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()

# Column names and types of the ad log in the order of the raw text fields.
AD_LOG_COLUMNS = (
    ("sessionid", _S), ("advertisersid", _I), ("adorderid", _I), ("adcreativeid", _I),
    ("adplatformproviderid", _I), ("sdkversion", _S), ("adplatformkey", _S),
    ("putinmodeltype", _I), ("requestmode", _I), ("adprice", _D), ("adppprice", _D),
    ("requestdate", _S), ("ip", _S), ("appid", _S), ("appname", _S), ("uuid", _S),
    ("device", _S), ("client", _I), ("osversion", _S), ("density", _S), ("pw", _I),
    ("ph", _I), ("long", _S), ("lat", _S), ("provincename", _S), ("cityname", _S),
    ("ispid", _I), ("ispname", _S), ("networkmannerid", _I), ("networkmannername", _S),
    ("iseffective", _I), ("isbilling", _I), ("adspacetype", _I), ("adspacetypename", _S),
    ("devicetype", _I), ("processnode", _I), ("apptype", _I), ("district", _S),
    ("paymode", _I), ("isbid", _I), ("bidprice", _D), ("winprice", _D), ("iswin", _I),
    ("cur", _S), ("rate", _D), ("cnywinprice", _D), ("imei", _S), ("mac", _S),
    ("idfa", _S), ("openudid", _S), ("androidid", _S), ("rtbprovince", _S),
    ("rtbcity", _S), ("rtbdistrict", _S), ("rtbstreet", _S), ("storeurl", _S),
    ("realip", _S), ("isqualityapp", _I), ("bidfloor", _D), ("aw", _I), ("ah", _I),
    ("imeimd5", _S), ("macmd5", _S), ("idfamd5", _S), ("openudidmd5", _S),
    ("androididmd5", _S), ("imeisha1", _S), ("macsha1", _S), ("idfasha1", _S),
    ("openudidsha1", _S), ("androididsha1", _S), ("uuidunknow", _S), ("userid", _S),
    ("iptype", _I), ("initbidprice", _D), ("adpayment", _D), ("agentrate", _D),
    ("lomarkrate", _D), ("adxrate", _D), ("title", _S), ("keywords", _S), ("tagid", _S),
    ("callbackdate", _S), ("channelid", _S), ("mediatype", _I),
)

AD_LOG_FIELD_COUNT = len(AD_LOG_COLUMNS)

AD_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AD_LOG_COLUMNS])
