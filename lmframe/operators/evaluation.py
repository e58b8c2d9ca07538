"""Scoring agent replies against expected answers, and summarising a run.

Rule-based scores: exact match and containment after normalising case and
white space, and token F1 over distinct word tokens.  A judge model can add its
verdict beside them (``judge_replies`` in ``agent_loop``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmframe.functions.text import is_blank, normalize_text, word_tokens


def evaluation_requests(cases: DataFrame) -> DataFrame:
    """The evaluation set with its request column named ``request``.

    Accepts a table whose request column is called ``inputs`` or ``request``
    and fails before any work when neither exists.
    """
    if "request" in cases.columns:
        return cases
    if "inputs" in cases.columns:
        return cases.withColumnRenamed("inputs", "request")
    raise ValueError("the evaluation table needs a column named 'inputs' or 'request'")


def token_f1(reply: Column, expected: Column) -> Column:
    """F1 of the distinct word tokens of a reply against those of the expected answer."""
    t_reply, t_exp = word_tokens(reply), word_tokens(expected)
    common = F.size(F.array_intersect(t_reply, t_exp))
    precision = F.try_divide(common, F.size(t_reply))
    recall = F.try_divide(common, F.size(t_exp))
    return F.when(common == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))


def score_replies(cases: DataFrame, replies: DataFrame) -> DataFrame:
    """Score each case's reply against its expected response.

    ``replies`` has (request_id, content).  Expected null or blank: scores
    null.  No reply: exact_match and contains false, token_f1 0 and error
    'no_reply'.
    """
    cases = evaluation_requests(cases)
    joined = cases.join(replies.select(F.col("request_id").alias("case_id"),
                                       F.col("content").alias("reply")), "case_id", "left")
    expected, reply = F.col("expected_response"), F.col("reply")
    unscored = expected.isNull() | is_blank(expected)
    no_reply = reply.isNull()

    def score(value, missing):
        return F.when(unscored, F.lit(None)).when(no_reply, F.lit(missing)).otherwise(value)

    return joined.select(
        "case_id", "topic", "reply",
        score(normalize_text(reply) == normalize_text(expected), False).cast("boolean")
        .alias("exact_match"),
        score(F.contains(normalize_text(reply), normalize_text(expected)), False).cast("boolean")
        .alias("contains"),
        score(token_f1(reply, expected), 0.0).cast("double").alias("token_f1"),
        F.when(~unscored & no_reply, F.lit("no_reply")).alias("error"))


def summarize(results: DataFrame) -> DataFrame:
    """Overall and per-topic summary of scored cases.

    There is always one overall row, also for no cases; cases without a topic are a
    topic of their own.
    """
    scored = F.col("token_f1").isNotNull()
    measures = [
        F.count("*").alias("n_cases"),
        F.count_if(scored).alias("n_scored"),
        F.count_if(F.col("error") == "no_reply").alias("n_no_reply"),
        F.avg(F.when(scored, F.col("exact_match").cast("double"))).alias("exact_match_rate"),
        F.avg(F.when(scored, F.col("contains").cast("double"))).alias("contains_rate"),
        F.avg(F.when(scored, F.col("token_f1"))).alias("mean_token_f1")]
    overall = results.agg(*measures).select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("topic"), "*")
    return overall.unionByName(results.groupBy("topic").agg(*measures).withColumn("scope", F.lit("topic")))
