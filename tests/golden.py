"""A two-batch golden case with hand-worked results.

All rows are made up for the tests. Batch B1 is 2025-01-01, B2 2025-01-02;
times are epoch milliseconds in June 2015.
"""

import datetime as dt

from clickmart import schemas

B1 = dt.date(2025, 1, 1)
B2 = dt.date(2025, 1, 2)

EVENTS = [
    (1433116800999, "v1", "view", 10, None, B1),
    (1433116800999, "v1", "view", 10, None, B1),
    (1433116801000, "v2", "VIEW", 10, None, B1),
    (1433120400000, "v1", "addtocart", 10, None, B1),
    (1433124000000, "v1", "transaction", 10, "t1", B1),
    (1433203199999, "v3", "view", 20, None, B1),
    (1433203200000, "v3", "view", 30, None, B1),
    (1433130000000, "v4", "view", 20, None, B2),
    (1433289600000, "v2", "transaction", 40, "t2", B2),
    (1433289601000, "v2", "click", 50, None, B2),
]

PROPERTIES = [
    (1433000000000, 10, "categoryid", "5", B1),
    (1433100000000, 10, "categoryid", "6", B1),
    (1433000000000, 10, "available", "1", B1),
    (1433000000000, 20, "categoryid", "7", B1),
    (1433000000000, 30, "categoryid", "1", B1),
    (1432000000000, 20, "categoryid", "5", B2),
    (1433000000000, 40, "categoryid", "", B2),
    (1433000000000, 60, "categoryid", "999", B2),
]

TREE = [
    (1, None, B1),
    (11, None, B1),
    (5, 1, B1),
    (6, 11, B1),
    (7, 11, B1),
]


def frames(spark, batches=(B1, B2)):
    from clickmart.sources.tables import RawFeeds

    ev = spark.createDataFrame([r for r in EVENTS if r[-1] in batches], schemas.RAW_EVENTS)
    pr = spark.createDataFrame([r for r in PROPERTIES if r[-1] in batches], schemas.RAW_ITEM_PROPERTIES)
    tr = spark.createDataFrame([r for r in TREE if r[-1] in batches], schemas.RAW_CATEGORY_TREE)
    return RawFeeds(ev, pr, tr)


def d(month, day):
    return dt.date(2015, month, day)
