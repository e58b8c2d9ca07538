"""The prompt classifier: training, scoring, metrics and reply checks.

The built-in classifier is multinomial Naive Bayes with add-one smoothing over
binary word features (McCallum and Nigam, 1998), trained with MLlib: a regex
tokenizer, a learned vocabulary (``CountVectorizer``, capped at ``vocab_size``
terms, which also bounds the model's size), a label indexer in alphabetical
order, ``NaiveBayes`` and the index-to-label step.  It is not a language
model; it has the same inputs and purpose as fine-tuning one for a closed set
of classes.  Naive Bayes is fitted exactly in one pass over the data, which is
its equivalent of training epochs: more passes would give the same model.

Training and scoring run in the JVM; the label column is never read when
scoring, and equal question texts always get equal predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmframe.functions.structured import ResponseFormat
from lmframe.functions.text import is_blank, strip_ws
from lmframe.operators.agents import message
from lmframe.operators.chat import ChatModel, chat_request, model_answers, opened_requests
from lmframe.operators.training import CLASSES

TOKEN_SEPARATORS = r"[^\p{L}\p{N}]+"


def train_classifier(examples: DataFrame, text: str = "question", label: str = "label",
                     smoothing: float = 1.0, vocab_size: int = (1 << 31) - 1) -> PipelineModel:
    """Fit the classifier on rows of (text, label); returns an MLlib PipelineModel."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_SEPARATORS,
                       toLowercase=True),
        CountVectorizer(inputCol="_tokens", outputCol="_features", binary=True,
                        vocabSize=vocab_size),
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc",
                      handleInvalid="skip"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw",
                   smoothing=smoothing, modelType="multinomial"),
    ])
    model = pipeline.fit(examples.select(F.col(text).alias("_text"), F.col(label)))
    tokenizer, vocabulary, indexer, bayes = model.stages
    # The scoring model leaves out the label indexer: it never reads labels.
    return PipelineModel(stages=[tokenizer, vocabulary, bayes, IndexToString(
        inputCol="_prediction", outputCol="_predicted", labels=indexer.labels)])


def model_labels(model: PipelineModel) -> list[str]:
    """The class names of a trained classifier, in prediction-index order."""
    return list(model.stages[-1].getLabels())


def predict(model: PipelineModel, df: DataFrame, text: str = "question",
            output: str = "predicted", keep: list[str] | None = None) -> DataFrame:
    """Add the predicted class; null for a null or blank text.

    The text is trimmed before scoring, as in training.  ``keep`` adds the
    class probabilities (``_probability``) or other pipeline columns.
    """
    clean = strip_ws(F.col(text))
    usable = clean.isNotNull() & ~is_blank(clean)
    scored = model.transform(df.withColumn("_text", F.when(usable, clean).otherwise(F.lit(""))))
    scored = scored.withColumn(output, F.when(usable, F.col("_predicted")))
    drop = [c for c in ("_text", "_tokens", "_features", "_raw", "_probability", "_prediction",
                        "_predicted", "_label") if c not in (keep or [])]
    return scored.drop(*drop)


@dataclass
class ClassifierChat(ChatModel):
    """Answers with the class of the last question, as a JSON string.

    Without a classifier there is no answer.
    """

    classifier: PipelineModel | None

    def answer(self, requests: DataFrame) -> DataFrame:
        """See ``ChatModel.answer``."""
        asked = opened_requests(requests)
        if self.classifier is None:
            return model_answers(asked, F.lit(None))
        text = F.regexp_replace(F.to_json(F.array("predicted")), r"^\[|\]$", "")
        return model_answers(predict(self.classifier, asked, "user"), F.when(F.col("predicted").isNotNull(), text))


def class_report(scored: DataFrame, label: str, predicted: str,
                 classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Per-class counts, precision and recall of ``predicted`` against ``label``.

    One row per class, even with zero counts.  precision = tp / n_predicted and
    recall = tp / n_true, null when the denominator is 0.
    """
    spark = scored.sparkSession
    names = spark.createDataFrame([(c,) for c in classes], "class string")
    # One aggregation: every row counts once for its label and once for its prediction.
    hit = (F.col(label) == F.col(predicted)).cast("int")
    sides = scored.select(F.explode(F.array(
        F.struct(F.col(label).alias("class"), F.lit(1).alias("t"), F.lit(0).alias("p"),
                 F.coalesce(hit, F.lit(0)).alias("tp")),
        F.struct(F.col(predicted).alias("class"), F.lit(0).alias("t"), F.lit(1).alias("p"),
                 F.lit(0).alias("tp")))).alias("s")).select("s.*").where(F.col("class").isNotNull())
    counts = sides.groupBy("class").agg(F.sum("t").alias("n_true"), F.sum("p").alias("n_predicted"),
                                        F.sum("tp").alias("tp"))
    out = names.join(counts, "class", "left").na.fill(0, ["n_true", "n_predicted", "tp"])
    return out.select(
        "class", F.col("n_true").cast("bigint"), F.col("n_predicted").cast("bigint"),
        F.col("tp").cast("bigint"),
        F.try_divide(F.col("tp"), F.col("n_predicted")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("n_true")).cast("double").alias("recall"))


def training_metrics(model: PipelineModel, train: DataFrame, held_out: DataFrame,
                     text: str = "question", label: str = "label",
                     classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Quality of a training run as a table, per epoch and per class.

    ``scope`` 'epoch' rows give, per split, the row count, accuracy and mean
    log loss of the model after its (single, exact) training pass; 'class'
    rows give per-class counts, precision and recall per split.
    """
    labels = model_labels(model)
    pieces = []
    for split, df in (("train", train), ("held_out", held_out)):
        scored = predict(model, df, text, keep=["_probability"])
        prob = F.element_at(vector_to_array("_probability"),
                            F.array_position(F.array(*[F.lit(x) for x in labels]),
                                             F.col(label)).cast("int"))
        scored = scored.withColumn("_p", prob)
        epoch = scored.agg(
            F.count("*").alias("n_rows"),
            F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("accuracy"),
            F.avg(-F.log(F.greatest(F.col("_p"), F.lit(1e-15)))).alias("log_loss"))
        pieces.append(epoch.select(
            F.lit("epoch").alias("scope"), F.lit(split).alias("split"),
            F.lit(1).alias("epoch"), F.lit(None).cast("string").alias("class"),
            "n_rows", "accuracy", "log_loss",
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall")))
        per_class = class_report(scored, label, "predicted", classes)
        pieces.append(per_class.select(
            F.lit("class").alias("scope"), F.lit(split).alias("split"),
            F.lit(None).cast("int").alias("epoch"), "class",
            F.col("n_true").alias("n_rows"), F.lit(None).cast("double").alias("accuracy"),
            F.lit(None).cast("double").alias("log_loss"), "precision", "recall"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------- logged class replies


def class_enum(classes: tuple[str, ...] = CLASSES) -> ResponseFormat:
    """The reply schema of the classifier: a string limited to the classes."""
    return ResponseFormat({"type": "string", "enum": list(classes)}, name="classification")


def class_reply(content: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    """struct(valid, predicted) for a reply: a JSON string in the enum or a bare class name."""
    fmt = class_enum(classes)
    bare = content.isin(*classes)
    valid = F.when(content.isNull(), F.lit(None).cast("boolean")).otherwise(
        fmt.valid(content) | bare)
    predicted = F.when(bare, content).otherwise(fmt.value(content))
    return F.struct(valid.alias("valid"), F.when(valid, predicted).alias("predicted"))


def validate_class_replies(completions: DataFrame, classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Check logged classification replies; one row per completion_id."""
    replies = (completions.where(F.col("task") == "classify")
               .select("completion_id", "prompt_id", "content")
               .dropDuplicates(["completion_id"]))
    checked = replies.withColumn("_r", class_reply(F.col("content"), classes))
    return checked.select("completion_id", "prompt_id", F.col("_r.valid").alias("valid"),
                          F.col("_r.predicted").alias("predicted"))


def classification_requests(prompts: DataFrame, completions: DataFrame, system_prompt: str,
                            classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """What is known of each question's class, and the chat request that asks for the rest.

    ``prompts`` has prompt_id and question; blank questions are left out.  ``logged_class`` is the
    class of the latest valid logged reply (created_at, then the larger completion_id), else null;
    only then is there a ``request``, held to the classes by its response format.
    """
    replies = completions.where(F.col("task") == "classify").select(
        "prompt_id", class_reply(F.col("content"), classes)["predicted"].alias("logged_class"),
        F.struct("created_at", "completion_id").alias("at"))
    known = (replies.where(F.col("logged_class").isNotNull()).groupBy("prompt_id")
             .agg(F.max_by("logged_class", "at").alias("logged_class")))
    questions = prompts.where(~is_blank(F.col("question"))).dropDuplicates(["prompt_id"]).select("prompt_id", "question")
    request = chat_request(F.array(message("system", F.lit(system_prompt)), message("user", F.col("question"))),
                           response_format=ResponseFormat({"type": "string", "enum": list(classes)}, name="class"))
    return questions.join(known, "prompt_id", "left").withColumn("request", F.when(F.col("logged_class").isNull(), request))


def evaluate_logged_classifier(completions: DataFrame, cleaned: DataFrame,
                               classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Per-class counts, precision and recall of logged replies against cleaned labels.

    Each accepted prompt is judged by its latest classify reply (created_at,
    then larger completion_id); invalid replies predict nothing and prompts
    without a reply are left out.
    """
    replies = (completions.where(F.col("task") == "classify")
               .select("completion_id", "prompt_id", "created_at", "content"))
    latest = (replies.groupBy("prompt_id")
              .agg(F.max_by(F.col("content"), F.struct("created_at", "completion_id"))
                   .alias("content")))
    truth = cleaned.where(F.col("reject_reason").isNull()).select("prompt_id", "label")
    judged = (truth.join(latest, "prompt_id")
              .withColumn("predicted", class_reply(F.col("content"), classes)["predicted"]))
    return class_report(judged, "label", "predicted", classes)
