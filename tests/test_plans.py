"""Physical plans: no Python where expressions suffice, pruned scans, one model call."""

from __future__ import annotations

from pyspark.sql import functions as F

from lmframe.operators import mail
from lmframe.operators.models import HashingEmbedder, model_query
from lmframe.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_runs_without_python(spark, sf0001):
    plan = _plan(mail.extract_email_json(read_table(spark, sf0001, "mail_messages")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(mail.extraction_prompts(read_table(spark, sf0001, "mail_messages")))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and "arrived_at" not in scan[0] and "from_email" not in scan[0]


def test_model_call_planned_once(spark, sf0001):
    df = read_table(spark, sf0001, "mail_messages").select(
        "id", model_query(HashingEmbedder(8), F.col("content")).alias("v"))
    plan = _plan(df.where(F.size("v") == 8).select("id", "v"))
    assert plan.count("ArrowEvalPython") == 1


def test_current_state_pre_aggregates_before_shuffle(spark, sf0001):
    plan = _plan(mail.current_state(read_table(spark, sf0001, "mail_messages")))
    assert "partial_" in plan


def test_task_code_runs_where_the_package_is_not_installed(tmp_path):
    """Python workers started outside the repository cannot import the package;
    its task code must travel with the tasks."""
    import subprocess
    import sys
    import textwrap
    from pathlib import Path

    repo = Path(__file__).resolve().parents[1]
    script = tmp_path / "job.py"
    script.write_text(textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {str(repo)!r})
        from pyspark.sql import SparkSession, functions as F
        from lmframe.operators import search
        from lmframe.operators.models import HashingEmbedder, model_query
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        docs = spark.createDataFrame([(1, "wind farm"), (2, "solar panel"), (3, "wind turbine")],
                                     "id long, text string")
        docs = docs.withColumn("text_vector", model_query(HashingEmbedder(16), F.col("text")))
        q = docs.select(F.col("id").alias("query_id"), F.col("text_vector").alias("query_vector"))
        for bb in (0, 1 << 20):
            rows = search.knn(q, docs, k=2, dimension=16, broadcast_bytes=bb).collect()
            assert len(rows) == 6, rows
        print("ok")
    """))
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
