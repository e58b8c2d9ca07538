"""Declared schemas of the input tables.

Reading with a declared schema keeps a job's output schema fixed before it
starts, lets Spark skip schema inference on large folders, and makes streaming
reads possible (file streams need a schema up front).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MESSAGE = "struct<role:string,content:string>"
MESSAGES = f"array<{MESSAGE}>"
TOOL_CALL = "struct<name:string,arguments:string>"

TABLE_SCHEMAS: dict[str, str] = {
    "mail_messages": (
        "id bigint, revised_at timestamp, arrived_at timestamp, from_email string, "
        "to_email string, title string, content string, lang string"
    ),
    "index_batches": (
        "batch_id bigint, batch_ts timestamp, row_ts timestamp, id bigint, from_email string, "
        "to_email string, title string, content string, text_vector array<float>"
    ),
    "search_requests": (
        "query_id bigint, asked_at timestamp, user_email string, query_text string, "
        "query_vector array<float>, num_results int, columns array<string>"
    ),
    "tagged_prompts": (
        "prompt_id bigint, question string, tagged_category string, tagged_by string, "
        "tagged_at timestamp"
    ),
    "translation_requests": (
        "req_id bigint, submitted_at timestamp, text string, src_lang string, "
        "tgt_lang string, priority string"
    ),
    "agent_requests": (
        f"request_id bigint, received_at timestamp, config_name string, messages {MESSAGES}, "
        "custom_inputs map<string,string>"
    ),
    "eval_cases": (
        f"case_id bigint, inputs struct<messages:{MESSAGES}>, expected_response string, "
        "topic string, added_at timestamp"
    ),
    "completions": (
        "completion_id bigint, task string, request_id bigint, prompt_id bigint, "
        "message_id bigint, step int, created_at timestamp, logged_at timestamp, "
        f"content string, finish_reason string, tool_calls array<{TOOL_CALL}>, "
        "output_meta string, completion_tokens int"
    ),
    "tool_functions": (
        "function_id bigint, catalog_name string, schema_name string, function_name string, "
        "description string"
    ),
    "agent_configs": (
        "config_name string, llm_endpoint string, agent_prompt string, "
        "tool_patterns array<string>, max_steps int"
    ),
    "tool_sources": "tool_name string, record_kind string, result_fields array<string>",
    "service_records": (
        "record_id bigint, record_kind string, ref_no bigint, recorded_at timestamp, status string, "
        "amount_cents bigint, quantity bigint, owner_email string, note string"
    ),
    "glossary_entries": (
        "entry_id bigint, updated_at timestamp, src_lang string, tgt_lang string, "
        "source_word string, target_word string"
    ),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])
