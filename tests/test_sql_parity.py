"""Every job that has equivalent SQL gives the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from lmframe.plans import agent_jobs, index_jobs, mail_jobs, stream_jobs, training_jobs, \
    translation_jobs
from tests.util import assert_same, duck

CASES = [
    (mail_jobs.mail_current_state, mail_jobs.CURRENT_MAIL_STATE_SQL),
    (mail_jobs.build_extraction_prompts, mail_jobs.EXTRACTION_PROMPTS_SQL),
    (mail_jobs.extract_email_json, mail_jobs.FIRST_EMAIL_JSON_SQL),
    (mail_jobs.validate_extraction_replies, mail_jobs.EXTRACTION_REPLY_CHECK_SQL),
    (mail_jobs.score_extraction_replies, mail_jobs.EXTRACTION_REPLY_SCORES_SQL),
    (translation_jobs.translation_coverage_report, translation_jobs.TRANSLATION_COVERAGE_SQL),
    (index_jobs.conform_index_rows, index_jobs.INDEX_ROW_CHECK_SQL),
    (index_jobs.index_reject_report, index_jobs.INDEX_REJECTS_SQL),
    (index_jobs.similarity_search, index_jobs.SIMILARITY_SEARCH_SQL),
    (training_jobs.prepare_training_data, training_jobs.TRAINING_RULES_SQL),
    (index_jobs.create_vector_index, index_jobs.FIRST_BATCH_INDEX_SQL),
    (index_jobs.upsert_index_batches, index_jobs.INDEX_STATE_SQL),
    (index_jobs.reopen_index, index_jobs.INDEX_SPEC_SQL),
    (index_jobs.knn_search_requests, index_jobs.KNN_L2_SQL),
    (index_jobs.knn_search_cosine, index_jobs.KNN_COSINE_SQL),
    (index_jobs.knn_search_dot, index_jobs.KNN_DOT_SQL),
    (index_jobs.related_messages, index_jobs.RELATED_MESSAGES_SQL),
    (training_jobs.clean_tagged_prompts, training_jobs.CLEANED_PROMPTS_SQL),
    (training_jobs.class_system_prompt, training_jobs.CLASS_PROMPT_SQL),
    (training_jobs.build_chat_examples, training_jobs.CHAT_EXAMPLES_SQL),
    (training_jobs.validate_class_replies, training_jobs.CLASS_REPLY_CHECK_SQL),
    (training_jobs.evaluate_classifier, training_jobs.LOGGED_CLASSIFIER_SQL),
    (agent_jobs.normalize_agent_requests, agent_jobs.NORMALIZED_REQUESTS_SQL),
    (agent_jobs.normalize_conversation_turns, agent_jobs.FOLDED_TURNS_SQL),
    (agent_jobs.inject_user_context, agent_jobs.USER_CONTEXT_SQL),
    (agent_jobs.expand_tool_patterns, agent_jobs.EXPANDED_TOOLS_SQL),
    (agent_jobs.attach_tools, agent_jobs.ATTACHED_TOOLS_SQL),
    (agent_jobs.prepare_agent_requests, agent_jobs.PREPARED_REQUESTS_SQL),
    (agent_jobs.split_traces, agent_jobs.SPLIT_TRACES_SQL),
    (agent_jobs.trace_spans, agent_jobs.TRACE_SPANS_SQL),
    (agent_jobs.final_agent_replies, agent_jobs.FINAL_REPLIES_SQL),
    (agent_jobs.unattached_tool_calls, agent_jobs.UNATTACHED_CALLS_SQL),
    (agent_jobs.step_limit_report, agent_jobs.STEP_LIMIT_SQL),
    (agent_jobs.completion_health_report, agent_jobs.HEALTH_REPORT_SQL),
    (agent_jobs.evaluate_agent_responses, agent_jobs.AGENT_SCORES_SQL),
    (agent_jobs.summarize_evaluation, agent_jobs.EVALUATION_SUMMARY_SQL),
    (translation_jobs.resolve_translation_params, translation_jobs.RESOLVED_PARAMS_SQL),
    (stream_jobs.mail_ingest_stream, stream_jobs.MAIL_STATE_SQL),
    (stream_jobs.extract_email_stream, stream_jobs.REVISION_EMAIL_JSON_SQL),
    (stream_jobs.upsert_index_stream, index_jobs.INDEX_STATE_SQL),
    (stream_jobs.knn_search_stream, index_jobs.KNN_L2_SQL),
    (stream_jobs.agent_request_stream_prep, agent_jobs.PREPARED_REQUESTS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
