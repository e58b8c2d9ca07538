"""Model backends and the ``model_query`` column function.

A backend turns prompts into replies (text) or texts into vectors.  There are
two ways to provide one:

* an **expression backend** implements ``expression(prompt)`` and returns a
  Spark Column; it runs JVM-side with no Python hop (the built-in regular
  expression extractor does this);
* a **batch backend** implements ``load()``, returning a function from a list
  of inputs to a list of outputs of the same length.  ``load`` runs once per
  task, so a model is loaded once per Python worker, never per row.  This is
  where a user plugs in a real model.  ``model_query`` sends Arrow batches of
  non-null inputs, retries failed calls a bounded number of times and records
  a per-row error instead of failing the job.  A backend that returns the wrong
  number of results fails the job, since rows could no longer be matched.

Model UDFs are marked nondeterministic so that Spark plans each call once and
never re-runs a model because a filter reads its result.

The built-in backends are classical methods, not language models:
``RegexExtractor`` (one pattern per field, answers in JSON) and
``HashingEmbedder`` (signed feature hashing of word tokens, scaled to unit
length; Weinberger et al., 2009).
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from lmframe.functions.structured import ResponseFormat, reply_conforms
from lmframe.functions.text import EMAIL_PATTERN

REPLY_TYPE = StructType([StructField("content", StringType()), StructField("error", StringType())])
VECTOR_TYPE = ArrayType(FloatType())


class Backend:
    """Base class of model backends.

    ``returns`` is ``"string"`` for text models and ``"array<float>"`` for
    embedding models.  Subclasses implement ``expression`` or ``load``.
    """

    returns: str = "string"
    batch_size: int = 64
    max_retries: int = 2

    def expression(self, prompt: Column) -> Column | None:
        """A JVM expression computing the reply of ``prompt``, or None for batch backends."""
        return None

    def load(self) -> Callable[[list[Any]], list[Any]]:
        """Return a function from a list of inputs to a list of outputs; called once per task."""
        raise NotImplementedError


def _call_with_retries(fn, items, retries, pause=0.05):
    last = None
    for attempt in range(retries + 1):
        try:
            return fn(items), None
        except Exception as exc:
            last = exc
            time.sleep(pause * (2 ** attempt))
    return None, f"{type(last).__name__}: {last}"


def _reply_udf(backend: Backend):
    """Iterator pandas UDF: prompt -> struct<content, error> (text backends)."""

    @F.pandas_udf(REPLY_TYPE)
    def reply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fn = backend.load()
        for prompts in batches:
            content = np.full(len(prompts), None, dtype=object)
            error = np.full(len(prompts), None, dtype=object)
            idx = np.flatnonzero(prompts.notna().to_numpy())
            for start in range(0, len(idx), backend.batch_size):
                part = idx[start:start + backend.batch_size]
                items = prompts.iloc[part].tolist()
                out, err = _call_with_retries(fn, items, backend.max_retries)
                if err is not None:
                    error[part] = err
                    continue
                if len(out) != len(items):
                    raise RuntimeError(
                        f"backend returned {len(out)} results for {len(items)} inputs")
                content[part] = out
            yield pd.DataFrame({"content": content, "error": error})

    return reply


def _vector_udf(backend: Backend):
    """Iterator Arrow UDF: text -> array<float> (embedding backends).

    Vectors go to Spark as Arrow arrays, one for each batch of the model.  A pandas UDF would turn them into
    lists of Python numbers, which take several times their size.
    """

    @F.arrow_udf(VECTOR_TYPE)
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = backend.load()
        for texts in (batch.slice(start, backend.batch_size) for batch in batches
                      for start in range(0, len(batch), backend.batch_size)):
            items = texts.drop_null().to_pylist()
            vecs, err = _call_with_retries(fn, items, backend.max_retries) if items else ([], None)
            if err is not None:
                raise RuntimeError(f"embedding backend failed: {err}")
            if len(vecs) != len(items):
                raise RuntimeError(f"backend returned {len(vecs)} vectors for {len(items)} inputs")
            missing = texts.is_null()
            sizes = np.zeros(len(texts) + 1, np.int32)
            sizes[1:][~missing.to_numpy(zero_copy_only=False)] = [len(v) for v in vecs]
            values = np.concatenate([np.zeros(0, np.float32), *vecs]).astype(np.float32, copy=False)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(values), mask=missing)

    return embed


def model_reply(model: Backend, prompt: Column | str) -> Column:
    """Apply a text model to each row: struct<content, error>.

    Null prompts give a null content with no model call.
    """
    prompt = F.col(prompt) if isinstance(prompt, str) else prompt
    expr = model.expression(prompt)
    if expr is not None:
        return F.struct(expr.alias("content"), F.lit(None).cast("string").alias("error"))
    return _reply_udf(model).asNondeterministic()(prompt)


def model_query(model: Backend, prompt: Column | str) -> Column:
    """Apply a model to each row: reply text for text models, a vector for embedders."""
    prompt = F.col(prompt) if isinstance(prompt, str) else prompt
    if model.returns == "array<float>":
        expr = model.expression(prompt)
        if expr is not None:
            return expr
        return _vector_udf(model).asNondeterministic()(prompt)
    return model_reply(model, prompt)["content"]


def embed_text(df: DataFrame, text: str, model: Backend, output: str = "embedding") -> DataFrame:
    """Append ``output``: the model's vector of ``text`` (null for null text)."""
    return df.withColumn(output, model_query(model, F.col(text)))


# ---------------------------------------------------------------- built-ins


@dataclass(frozen=True)
class RegexExtractor(Backend):
    """Answers an extraction prompt with a JSON object of regex matches.

    Each field holds the first match of its pattern in the prompt; fields
    without a match are left out, so a prompt with no match gives ``{}``.  The
    pattern must not match inside the instruction text.
    """

    fields: tuple[tuple[str, str], ...] = (("email", EMAIL_PATTERN),)

    def expression(self, prompt: Column) -> Column:
        """A JVM expression computing the reply of ``prompt``, or None for batch backends."""
        parts = []
        for name, pattern in self.fields:
            found = F.regexp_extract(prompt, pattern, 0)
            parts.append(F.when(found != "", found).alias(name))
        return F.when(prompt.isNotNull(), F.to_json(F.struct(*parts)))

    def load(self):
        """Return a function from a list of inputs to a list of outputs; called once per task."""
        compiled = [(name, re.compile(p)) for name, p in self.fields]

        def run(prompts):
            out = []
            for text in prompts:
                obj = {}
                for name, rx in compiled:
                    m = rx.search(text)
                    if m:
                        obj[name] = m.group(0)
                out.append(json.dumps(obj))
            return out

        return run


_TOKEN = re.compile(r"\w+", re.UNICODE)


@dataclass(frozen=True)
class HashingEmbedder(Backend):
    """Signed feature hashing of lower-cased word tokens, scaled to unit length.

    Deterministic and stateless: equal texts get equal vectors on every
    worker.  A text without tokens gets the zero vector.
    """

    dimension: int = 1024
    returns: str = "array<float>"
    batch_size: int = 256

    def load(self):
        """Return a function from a list of inputs to a list of outputs; called once per task."""
        import xxhash

        dim = self.dimension

        def run(texts):
            out = np.zeros((len(texts), dim), dtype=np.float64)
            seen: dict[str, tuple[int, float]] = {}  # bucket and sign of each distinct token
            for i, text in enumerate(texts):
                for tok in _TOKEN.findall(text.lower()):
                    hit = seen.get(tok)
                    if hit is None:
                        h = xxhash.xxh64_intdigest(tok.encode("utf-8"))
                        hit = seen[tok] = (h % dim, 1.0 if (h >> 63) == 0 else -1.0)
                    out[i, hit[0]] += hit[1]
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            np.divide(out, norms, out=out, where=norms > 0)
            return list(out.astype(np.float32))

        return run


@dataclass
class ModelRegistry:
    """Named models for the SQL surface (``model_query`` and ``model_embed``)."""

    models: dict[str, Backend] = field(default_factory=dict)

    def add(self, name: str, model: Backend) -> "ModelRegistry":
        """Register ``model`` under ``name``; returns the registry."""
        self.models[name] = model
        return self

    def register_sql(self, spark: SparkSession, formats: dict | None = None) -> None:
        """Register the SQL functions ``model_reply``, ``model_query`` and ``model_embed``.

        ``model_reply(name, prompt [, response_format])`` gives a struct: ``content``, ``valid`` and
        ``error``.  With a response format (JSON text) a reply that breaks it is asked for again, as
        often as the model's ``max_retries``; if it stays invalid, ``valid`` is false and the last reply
        is kept.  ``error`` says why a call failed.  ``model_query(name, prompt)`` gives the content alone,
        and ``model_embed(name, text)`` a vector.  Null prompts give nulls without a call.

        ``<format>_valid(reply)`` is registered for each of the ``formats``; it runs in the JVM.
        """
        models = dict(self.models)

        @F.pandas_udf("content string, valid boolean, error string")
        def sql_reply(names: pd.Series, prompts: pd.Series, response_format: pd.Series = None) -> pd.DataFrame:
            return _sql_replies(models, names, prompts, response_format)

        @F.pandas_udf(StringType())
        def sql_query(names: pd.Series, prompts: pd.Series) -> pd.Series:
            return _sql_replies(models, names, prompts)["content"]

        @F.pandas_udf(VECTOR_TYPE)
        def sql_embed(names: pd.Series, texts: pd.Series) -> pd.Series:
            out = np.full(len(texts), None, dtype=object)
            for name in names.dropna().unique():
                idx = np.flatnonzero((names == name).to_numpy() & texts.notna().to_numpy())
                vectors, error = _batch_results(models, name, texts.iloc[idx].tolist())
                if error is not None:
                    raise RuntimeError(f"embedding backend failed: {error}")
                for j, v in zip(idx, vectors):
                    out[j] = np.asarray(v, dtype=np.float32)
            return pd.Series(out)

        for name, function in (("model_reply", sql_reply), ("model_query", sql_query), ("model_embed", sql_embed)):
            spark.udf.register(name, function.asNondeterministic())
        for name, fmt in (formats or {}).items():
            fmt.register_sql(spark, name)


def _batch_results(models: dict, name: str, items: list) -> tuple[list | None, str | None]:
    """Results of the named model, which is loaded once per task, or the error of its last try."""
    if name not in models:
        raise ValueError(f"unknown model {name!r}")
    model = models[name]
    function = model.__dict__.get("_loaded")
    if function is None:
        function = model.load()
        object.__setattr__(model, "_loaded", function)
    out: list = []
    for start in range(0, len(items), model.batch_size):
        part = items[start:start + model.batch_size]
        found, error = _call_with_retries(function, part, model.max_retries)
        if error is not None:
            return None, error
        if len(found) != len(part):
            raise RuntimeError(f"backend returned {len(found)} results for {len(part)} inputs")
        out.extend(found)
    return out, None


def _sql_replies(models: dict, names: pd.Series, prompts: pd.Series, formats: pd.Series | None = None) -> pd.DataFrame:
    out = pd.DataFrame({c: np.full(len(prompts), None, dtype=object) for c in ("content", "valid", "error")})
    formats = pd.Series([None] * len(prompts)) if formats is None else formats
    asked = pd.DataFrame({"name": names, "format": formats.fillna("")})[prompts.notna().to_numpy() & names.notna().to_numpy()]
    for (name, text), rows in asked.groupby(["name", "format"]):
        schema = ResponseFormat.of(text).schema if text else None
        waiting = rows.index.to_numpy()
        for _ in range(1 + (models[name].max_retries if schema and name in models else 0)):
            found, error = _batch_results(models, name, prompts.loc[waiting].tolist())
            if error is not None:
                out.loc[waiting, "error"] = error
                break
            out.loc[waiting, "content"] = found
            if schema is None:
                break
            valid = np.array([reply is not None and reply_conforms(reply, schema) for reply in found])
            out.loc[waiting, "valid"] = valid
            waiting = waiting[~valid]
            if not len(waiting):
                break
    return out
