"""Recovered answers: no answer is lost or counted twice."""

import os

from pyspark.sql import functions as F

from campusdw.plans import quiz, recovery, warehouse
from campusdw.session import work_folder


def test_detail_recovered_and_left_out_add_up_to_all_answers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = work_folder(spark, "test-detail")
    recovered = recovery.write_whole_detail(spark, root, path)
    answers, catalogs = quiz.quiz_day_inputs(spark, root, None)
    known = [{tuple(r) for r in catalogs[name].select(key, "dn").distinct().collect()}
             for name, (key, _, _) in quiz.CATALOGS.items()]
    keys = [key for key, _, _ in quiz.CATALOGS.values()]
    left_out = sum(any((row[key], row.dn) not in ids for key, ids in zip(keys, known))
                   for row in answers.select(*keys, "dn").collect())
    stored = spark.read.parquet(path).count()
    assert recovered.count() > 0 and left_out > 0
    assert stored + left_out == answers.count()
    recovery.write_whole_detail(spark, root, path)
    assert spark.read.parquet(path).count() == stored


def test_the_latest_earlier_dump_stands_in_before_later_ones(spark):
    catalog = spark.createDataFrame([(1, "A", "2", "two"), (1, "A", "4", "four"), (2, "A", "3", "x"), (1, "B", "1", "b")],
                                    "id long, dn string, dt string, name string")
    found = recovery.nearest_dumps(catalog, "id", ["1", "2", "3", "4", "5"]).where(F.col("dn") == "A")
    assert {r.dt: r.name for r in found.where("id = 1").collect()} == {
        "1": "two", "2": "two", "3": "two", "4": "four", "5": "four"}
    assert {r.name for r in found.where("id = 2").collect()} == {"x"}


def test_answers_are_joined_to_each_catalog_once(spark, data_dir):
    answers, catalogs = quiz.quiz_day_inputs(spark, os.path.join(data_dir, "sf0.001"), None)
    days = [row.dt for row in answers.select("dt").distinct().collect()]
    detail = recovery.whole_detail(answers, catalogs, days)
    plan = detail._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "useranswer" in line for line in plan.splitlines()) == 1
    own = quiz.answer_detail(answers, catalogs)
    kept = detail.where("not recovered").drop("recovered")
    assert kept.exceptAll(own).isEmpty() and own.exceptAll(kept).isEmpty()


def test_the_detail_is_written_without_sorting_it(spark, data_dir, monkeypatch):
    table = warehouse.fresh_tables(spark)
    write, plans = recovery.overwrite_partitions, []

    def explained(rows, path, parts):
        name = table.create("tests.detail", rows.schema, tuple(parts))
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM {{rows}}", rows=rows).first()[0])
        write(rows, path, parts)

    monkeypatch.setattr(recovery, "overwrite_partitions", explained)
    recovery.write_whole_detail(spark, os.path.join(data_dir, "sf0.001"), work_folder(spark, "test-detail"))
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
