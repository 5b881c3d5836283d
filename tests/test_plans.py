"""Physical-plan properties the jobs rely on at scale."""

import re

from tidewater.plans import posts as ps
from tidewater.plans import transit as tr


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str, table: str) -> list[str]:
    out = []
    for block in plan.split("Scan parquet")[1:]:
        if f"/{table}.parquet" in block.split("ReadSchema", 1)[0]:
            out.append(re.search(r"ReadSchema: (.*)", block).group(1))
    return out


def test_stop_lookup_is_pruned_and_pushed(spark, sf001, capsys):
    plan = _plan(tr.buses_at_stop_from_tables(spark, sf001), capsys)
    assert _read_schemas(plan, "stoptimes") == ["struct<trip_id:string,stop_id:string>"]
    assert "EqualTo(name_stop,Central Interchange)" in plan
    assert "LeftSemi" in plan


def test_top_k_queries_keep_k_rows_per_task(spark, sf001, capsys):
    assert "TakeOrderedAndProject" in _plan(tr.busiest_stops_from_tables(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in _plan(ps.post_search_from_tables(spark, sf001), capsys)


def test_busiest_stops_are_broadcast_to_the_stops(spark, sf001, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(tr.busiest_stops_from_tables(spark, sf001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin Inner" in plan
