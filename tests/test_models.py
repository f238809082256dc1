"""Learned scores: feature tables and held-out quality on small logs built here.

The members, devices and request rhythms below are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventfunnel.operators import models

STEPS = ["/m/home", "/api/goods/detail", "/api/cart/add", "/api/order/submit", "/api/pay/confirm"]
EV = ("group_by string, event_name string, event_time timestamp, ds string, mmappid string, "
      "phonebrand string, mmchannel string, has_wifi boolean")


def propensity_log(members: int = 400, seed: int = 7):
    """Members on 'shop-ios' who open the cart early complete the funnel; others stall.
    Odd rows: a null member, null names, repeated rows and a null device."""
    rnd = random.Random(seed)
    rows = []
    day = dt.datetime(2026, 3, 5, 9, 0, 0)
    for m in range(members):
        app = "shop-ios" if m % 2 else "shop-android"
        t = day + dt.timedelta(minutes=rnd.randint(0, 600))
        converts = app == "shop-ios" and rnd.random() < 0.9
        path = STEPS[:2] + (["/api/cart/add"] if converts else ["/api/search/query"])
        for i, p in enumerate(path):
            rows.append((str(m), p, t + dt.timedelta(minutes=i), "2026-03-05", app, "brand", "ch", True))
        if converts:
            for i, p in enumerate(STEPS[3:]):
                rows.append((str(m), p, t + dt.timedelta(minutes=30 + i), "2026-03-05", app, "brand", "ch", True))
    rows.append((None, "/m/home", day, "2026-03-05", None, None, None, False))
    rows.append(("1", None, day + dt.timedelta(hours=20), "2026-03-05", "shop-ios", "brand", "ch", False))
    rows += rows[:3]
    return rows


def test_propensity_scores_every_member_day_and_ranks_held_out_days(spark):
    ev = spark.createDataFrame(propensity_log(), EV)
    fitted = models.conversion_propensity(spark, ev, STEPS)
    s = fitted.scores
    assert s.count() == ev.select("group_by", "ds").distinct().count()
    assert s.where(F.col("p_complete").isNull() | (F.col("p_complete") < 0) | (F.col("p_complete") > 1)).count() == 0
    assert fitted.test_auc is not None and fitted.test_auc > 0.9
    # the outcome step itself is not a feature
    assert "early_step5" not in s.columns


def test_propensity_label_is_the_funnel_outcome(spark):
    ev = spark.createDataFrame(propensity_log(60), EV)
    feats = models.propensity_features(ev, STEPS).select("group_by", "completed").collect()
    done = {r.group_by for r in feats if r.completed == 1}
    rows = propensity_log(60)
    payers = {r[0] for r in rows if r[1] == "/api/pay/confirm"}
    assert done == payers


CR = "group_by string, event_name string, event_time timestamp, ds string, useragent string, " \
     "mmdeviceid string, has_wifi boolean"


def crawler_log(people: int = 300, robots: int = 30, seed: int = 11):
    """People make a few requests minutes apart over several paths; robots fire dozens
    of requests per second across many paths.  Some robots hide their user agent."""
    rnd = random.Random(seed)
    paths = [f"/api/p{i}" for i in range(40)]
    rows = []
    base = dt.datetime(2026, 3, 6, 8, 0, 0)
    for m in range(people):
        t = base + dt.timedelta(minutes=rnd.randint(0, 600))
        for i in range(rnd.randint(3, 12)):
            rows.append((f"u{m}", rnd.choice(paths[:8]), t + dt.timedelta(seconds=40 * i + rnd.randint(0, 30)),
                         "2026-03-06", "Mozilla/5.0 (iPhone) ShopApp/5.4.0", f"d{m}", rnd.random() < 0.5))
    for r in range(robots):
        agent = "Mozilla/5.0 (compatible; ExampleCrawler/2.1)" if r % 3 else "Mozilla/5.0 (Linux) ShopApp/5.4.0"
        t = base + dt.timedelta(minutes=rnd.randint(0, 600))
        for s in range(rnd.randint(3, 8)):
            for k in range(rnd.randint(25, 40)):
                rows.append((f"r{r}", rnd.choice(paths), t + dt.timedelta(seconds=s, microseconds=k * 1000),
                             "2026-03-06", agent, None, False))
    rows.append((None, "/api/p1", base, "2026-03-06", None, None, False))
    return rows


def test_crawler_classifier_separates_held_out_robots(spark):
    ev = spark.createDataFrame(crawler_log(), CR)
    fitted = models.crawler_classifier(spark, ev)
    s = fitted.scores
    assert s.count() == ev.where(F.col("group_by").isNotNull()).select("group_by").distinct().count()
    assert fitted.test_auc is not None and fitted.test_auc > 0.95
    got = {r.group_by: r.is_crawler for r in s.select("group_by", "is_crawler").collect()}
    robots = [k for k in got if k.startswith("r")]
    people = [k for k in got if k.startswith("u")]
    assert sum(got[k] for k in robots) >= 0.9 * len(robots)
    assert sum(got[k] for k in people) <= 0.05 * len(people)


def test_crawler_features_count_bursts_and_requests(spark):
    rows = crawler_log(5, 2)
    ev = spark.createDataFrame(rows, CR)
    f = {r.group_by: r for r in models.crawler_features(ev).collect()}
    for m in ("r0", "r1"):
        assert f[m].crawler_hint == 1
        assert f[m].requests == sum(1 for r in rows if r[0] == m)
    assert all(f[f"u{i}"].crawler_hint == 0 for i in range(5))
