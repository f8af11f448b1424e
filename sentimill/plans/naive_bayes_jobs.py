"""Naive Bayes jobs: training state, scoring with saved or fresh models, evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.functions.hashing import DEFAULT_WIDTH
from sentimill.functions.text import MENTION_PATTERN, trim_spaces
from sentimill.operators import features, prepare
from sentimill.operators.naive_bayes import NaiveBayesModel, choose_class, nb_counts
from sentimill.operators.word2vec import freeze
from sentimill.session import new_run_dir
from sentimill.sources import saved_models
from sentimill.sources.tables import read_table

SAVED_NB_MODEL = 101
CONFUSION_COLS = ["tp", "fp", "fn", "tn"]


def _kept(spark, data_dir, train_percent=prepare.TRAIN_PERCENT):
    return prepare.kept_tweets(read_table(spark, data_dir, "tweets"), train_percent)


def nb_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes counts over every training tweet, bigram features."""
    train = features.featurize(_kept(spark, data_dir).filter("is_train"), "bigram")
    return nb_counts(train)


def bernoulli_nb_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes state over every training message: documents per bucket.

    Term presence (tf = 1 per distinct bucket of a row) summed per label and bucket gives
    the number of the label's documents that contain the bucket; the ``bucket IS NULL``
    rows hold each label's training documents.
    """
    kept = prepare.kept_messages(read_table(spark, data_dir, "messages")).filter("is_train")
    feats = features.featurize(kept, "unigram")
    feats = feats.withColumn("features", features.presence("features"))
    return nb_counts(feats).select(F.col("label").cast("int"), F.col("bucket").cast("int"),
                                   F.col("n").cast("bigint").alias("docs"))


def _score_texts(spark, data_dir, model: NaiveBayesModel, recipe="bigram") -> DataFrame:
    texts = (read_table(spark, data_dir, "tweets").select("text")
             .filter(F.col("text").isNotNull()).distinct())
    feats = features.featurize(texts, recipe, width=model.width)
    scored = feats.select("text", *[model.score(F.col("features"), c).alias(f"score_{c}") for c in (0, 1)])
    return scored.withColumn("prediction", choose_class({c: F.col(f"score_{c}") for c in (0, 1)}))


def predict_nb(spark: SparkSession, data_dir: str, model_id: int = SAVED_NB_MODEL) -> DataFrame:
    """Class scores and prediction of every distinct tweet text with a saved model."""
    row = saved_models.model_row(spark, data_dir, model_id)
    model = NaiveBayesModel.from_state(saved_models.nb_state(spark, data_dir, model_id),
                                       width=int(row["num_features"]))
    return _score_texts(spark, data_dir, model)


def holdout_counts(kept: DataFrame, recipe: str = "bigram", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Train once on the training rows, score every test row: one row of counts."""
    return _holdout_counts_of(features.featurize(kept, recipe, width=width), "features", width)


def _holdout_counts_of(feats: DataFrame, features_col: str, width: int) -> DataFrame:
    model = NaiveBayesModel.from_state(nb_counts(feats.filter("is_train"), features_col=features_col), width=width)
    scored = feats.withColumn("prediction", F.when(~F.col("is_train"), model.predict(F.col(features_col))))
    y, p, test = F.col("label"), F.col("prediction"), ~F.col("is_train")
    return scored.agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(test & (y == 1) & (p == 1)).alias("tp"),
        F.count_if(test & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(test & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(test & (y == 0) & (p == 0)).alias("tn"))


def _compared(spark: SparkSession, data_dir: str, key: str, key_type: str, variants: dict) -> DataFrame:
    """Held-out quality for each key's (recipe, width).

    Tweets are read and cleaned once: the features of all variants are stored side by side.
    """
    columns = {value: f"features_{k}" for k, value in enumerate(variants)}
    feats = features.featurize_all(_kept(spark, data_dir), {columns[value]: variant for value, variant in variants.items()})
    stored = freeze(spark, feats.select("label", "is_train", *columns.values()), f"{new_run_dir(spark, 'holdouts')}/features")
    parts = [_holdout_counts_of(stored, columns[value], width).withColumn(key, F.lit(value).cast(key_type))
             for value, (_, width) in variants.items()]
    return _with_holdout_metrics(reduce(DataFrame.unionByName, parts), [key])


def _with_holdout_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    return metrics.with_metrics(df).select(*keys, "n_train", "n_test", *CONFUSION_COLS,
                                           *metrics.METRIC_COLUMNS)


def nb_one_shot_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes trained once on all training tweets, scored on all test tweets."""
    return _with_holdout_metrics(holdout_counts(_kept(spark, data_dir)), [])


def nb_width_sweep(spark: SparkSession, data_dir: str, widths=(1000, 8000, 64000)) -> DataFrame:
    """One-shot naive Bayes held-out quality for several hashed widths."""
    return _compared(spark, data_dir, "width", "int", {w: ("bigram", w) for w in widths})


def nb_recipe_comparison(spark: SparkSession, data_dir: str, recipes=features.RECIPES) -> DataFrame:
    """One-shot naive Bayes held-out quality for each feature recipe (75/25 split)."""
    return _compared(spark, data_dir, "recipe", "string", {r: (r, DEFAULT_WIDTH) for r in recipes})


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_id: int = SAVED_NB_MODEL) -> DataFrame:
    """Every kept tweet scored by a frozen saved model; metrics per day batch.

    The model is loaded once; there is no split and no update.
    """
    row = saved_models.model_row(spark, data_dir, model_id)
    width = int(row["num_features"])
    model = NaiveBayesModel.from_state(saved_models.nb_state(spark, data_dir, model_id), width=width)
    kept = _kept(spark, data_dir)
    labels = saved_models.label_map(row)
    if labels:
        kept = kept.withColumn("label", prepare.map_label(trim_spaces(F.col("target")), labels))
    feats = features.featurize(kept, row["recipe"], width=width)
    scored = feats.withColumn("prediction", model.predict(F.col("features")))
    counts = metrics.confusion_counts(scored, ["batch_id"])
    return (metrics.with_metrics(counts)
            .withColumn("max_f1", metrics.running_max("f1", "batch_id"))
            .select("batch_id", "n", *CONFUSION_COLS, *metrics.METRIC_COLUMNS, "max_f1"))


def score_unlabelled(spark: SparkSession, data_dir: str, model_id: int = SAVED_NB_MODEL) -> DataFrame:
    """A raw sentiment label predicted for tweets whose own label is missing or unknown."""
    row = saved_models.model_row(spark, data_dir, model_id)
    width = int(row["num_features"])
    model = NaiveBayesModel.from_state(saved_models.nb_state(spark, data_dir, model_id), width=width)
    labels = saved_models.label_map(row)
    tweets = read_table(spark, data_dir, "tweets")
    raw = trim_spaces(F.col("target"))
    texts = (tweets.filter(F.col("text").isNotNull() & (raw.isNull() | ~raw.isin(*prepare.TWEET_LABELS)))
             .select("text").distinct())
    feats = features.featurize(texts, row["recipe"], width=width)
    inverse = F.create_map(*[x for raw_label, label in sorted(labels.items(), key=lambda kv: kv[1])
                             for x in (F.lit(label), F.lit(raw_label))])
    return (feats.select("text", model.predict(F.col("features")).alias("prediction"))
            .withColumn("predicted_target", F.element_at(inverse, F.col("prediction"))))


def nb_model_export(spark: SparkSession, data_dir: str, model_id: int = SAVED_NB_MODEL) -> DataFrame:
    """A saved naive Bayes model as log-prior and per-bucket log-likelihood tables."""
    row = saved_models.model_row(spark, data_dir, model_id)
    width = int(row["num_features"])
    state = saved_models.nb_state(spark, data_dir, model_id)
    docs = state.filter(F.col("bucket").isNull()).select("label", F.col("n").alias("n_c"))
    terms = state.filter(F.col("bucket").isNotNull())
    totals = terms.groupBy("label").agg(F.sum("n").alias("n_terms"))
    # Every (label, bucket) pair over the full width: labels x width rows, generated from
    # the label list with a range, not from the data.
    grid = docs.select("label", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bucket"))
    likelihood = (grid.join(terms, ["label", "bucket"], "left").join(totals, "label", "left")
                  .select("label", "bucket", F.log((F.coalesce("n", F.lit(0)) + 1)
                                                   / (F.coalesce("n_terms", F.lit(0)) + F.lit(width))).alias("log_prob")))
    # One row per class: the total over this tiny frame is a window, not a join.
    prior = docs.select("label", F.lit(None).cast("int").alias("bucket"),
                        F.log(F.col("n_c") / F.sum("n_c").over(Window.partitionBy())).alias("log_prob"))
    return likelihood.unionByName(prior).select(F.col("label").cast("int"), "bucket", "log_prob")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on test tweets when all from a score margin on are called positive.

    One row per distinct margin between the two classes' scores, rounded to three decimals.
    """
    feats = features.featurize(_kept(spark, data_dir), "bigram")
    model = NaiveBayesModel.from_state(nb_counts(feats.filter("is_train")))
    margin = F.round(model.score(F.col("features"), 1) - model.score(F.col("features"), 0), 3)
    counts = (feats.filter(~F.col("is_train")).select("label", margin.alias("threshold")).filter("threshold IS NOT NULL")
              .groupBy("threshold").agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")))
    # The windows run over distinct margins, whose number is bounded by their rounding.
    above, everyone = Window.orderBy(F.desc("threshold")), Window.partitionBy()
    curve = counts.select("threshold", F.sum("p").over(above).alias("tp"), F.sum("n").over(above).alias("fp"),
                          F.sum("p").over(everyone).alias("all_p"), F.sum("n").over(everyone).alias("all_n"))
    return curve.select("threshold", "tp", "fp", (F.col("all_p") - F.col("tp")).alias("fn"), (F.col("all_n") - F.col("fp")).alias("tn"),
                        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                        F.when(F.col("all_p") > 0, F.col("tp") / F.col("all_p")).otherwise(0.0).alias("recall"))


def hashtag_sentiment(spark: SparkSession, data_dir: str, model_id: int = SAVED_NB_MODEL) -> DataFrame:
    """Per day and hashtag, the tweets that carry it and the share that a saved model finds positive."""
    row = saved_models.model_row(spark, data_dir, model_id)
    width = int(row["num_features"])
    model = NaiveBayesModel.from_state(saved_models.nb_state(spark, data_dir, model_id), width=width)
    tags = F.filter(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), F.lit(0)), lambda m: F.startswith(m, F.lit("#")))
    tweets = (read_table(spark, data_dir, "tweets").dropDuplicates().filter("text IS NOT NULL")
              .select("text", prepare.day_batch(F.col("received_at")).alias("batch_id"),
                      F.array_distinct(F.transform(tags, lambda m: F.lower(F.substring(m, 2, 1 << 30)))).alias("tags"))
              .filter(F.size("tags") > 0))
    scored = features.featurize(tweets, row["recipe"], width=width).select(
        "batch_id", "tags", model.predict(F.col("features")).alias("prediction"))
    return (scored.select("batch_id", "prediction", F.explode("tags").alias("hashtag")).groupBy("batch_id", "hashtag")
            .agg(F.count("*").alias("n_tweets"), F.count_if(F.col("prediction") == 1).alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_tweets")))
