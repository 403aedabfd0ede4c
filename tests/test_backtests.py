"""Replays of the past use only what was known then."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.sources.tables import Tables, timestamp

NEW_YEAR = dt.datetime(2023, 1, 1)


@pytest.fixture()
def only_known(spark, sf001, tmp_path):
    """The tables without anything that became known after the new year."""
    known = Tables(spark, sf001, NEW_YEAR)
    known.order_facts(with_loaded_at=True).write.parquet(f"{tmp_path}/order_facts.parquet")
    known.reviews(tuple(S.ORDER_REVIEWS_SCHEMA.names)).write.parquet(f"{tmp_path}/order_reviews.parquet")
    return str(tmp_path)


def test_tables_as_of_a_time(spark, sf001, only_known):
    everything = Tables(spark, sf001)
    late = everything.order_facts(with_loaded_at=True).where(F.col("loaded_at") > timestamp(NEW_YEAR)).count()
    assert 0 < late == everything.order_facts().count() - Tables(spark, sf001, NEW_YEAR).order_facts().count()
    assert Tables(spark, sf001, NEW_YEAR).order_facts().columns == everything.order_facts().columns
    assert Tables(spark, sf001, NEW_YEAR).reviews().columns == everything.reviews().columns
    edge = everything.reviews(("created_at", "answered_at")).select(F.coalesce("answered_at", "created_at").alias("t")).where("t is not null").first()[0]
    at, before = (Tables(spark, sf001, t).reviews().count() for t in (edge, edge - dt.timedelta(microseconds=1)))
    assert at > before
