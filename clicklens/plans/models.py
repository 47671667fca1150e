"""Ranker training jobs: boosted trees and pairwise networks, from logs to rankings.

Training rounds are Spark jobs over search-partitioned rows. ``ROUNDS`` is
the number of boosting rounds the jobs run unless told otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schema as S
from clicklens.functions.columns import relevance
from clicklens.operators import clean as C
from clicklens.operators import datasets as D
from clicklens.operators import ranking as R
from clicklens.operators.boosting import BoostedModel, BoostedRanker, BoostingParams
from clicklens.session import ensure_checkpoint_dir, job_folder, run_folder
from clicklens.sources.logs import read_logs, read_test, table_path
from clicklens.sources.store import file_fingerprint, path_exists, write_json, write_ranking

ROUNDS = 2000
SEED = 42


def training_partitions(spark: SparkSession) -> int:
    """Partitions of the search-partitioned training rows: the session's shuffle partition count.

    Results of a seeded run are repeatable for a fixed count.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def default_splits(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned train and validation rows (85/15 by search) and the cleaned test log, 50 default features."""
    train, test = read_logs(spark, data_dir)
    rows = C.clean(train.withColumn(S.LABEL, relevance())).withColumn("split", D.group_split_column(train, 0.85, seed))
    tr = rows.where(F.col("split") == "train").drop("split")
    va = rows.where(F.col("split") == "validation").drop("split")
    return tr, va, C.clean(test)


def score_test(model: BoostedModel, test: DataFrame) -> DataFrame:
    """One score per distinct (search, hotel) of the test log; re-sent rows keep one version."""
    scored = model.score(model.prepare(test, [S.GROUP, S.ITEM]))
    return scored.groupBy(S.GROUP, S.ITEM).agg(F.max("score").alias("score"))


def trained_ranker(spark: SparkSession, data_dir: str, params: BoostingParams) -> tuple[BoostedModel, str]:
    """The ranker trained on the 50 default features of the labelled log, and the folder that holds it.

    Models are stored under the log's files and the settings, so everything asked about one model trains it once. A run
    that was stopped goes on from its last stored round.
    """
    params.validate()
    key = hashlib.sha256(repr((file_fingerprint(spark, [table_path(data_dir, "train_impressions")]), params)).encode()).hexdigest()[:16]
    folder = os.path.join(job_folder(spark, "boosted-rankers"), key)
    path = os.path.join(folder, "model")
    if not path_exists(spark, os.path.join(path, "model.json", "_SUCCESS")):
        train, validation, _ = default_splits(spark, data_dir, params.seed)
        ranker = BoostedRanker(params, S.default_features(), os.path.join(folder, "state"), S.CATEGORICAL_FEATURES)
        ranker.fit(spark, train, validation, training_partitions(spark)).save(spark, path)
    return BoostedModel.load(spark, path), folder


def _test_scores(spark: SparkSession, data_dir: str, params: BoostingParams) -> DataFrame:
    return score_test(trained_ranker(spark, data_dir, params)[0], C.clean(read_test(spark, data_dir)))


def fit_boosted_ranker(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Boosted-tree ranker with DART dropout, scored on the test log from the stored ensemble."""
    return _test_scores(spark, data_dir, BoostingParams(rounds=rounds))


def boosted_learning_curve(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Train and validation NDCG@5 after every boosting round."""
    _, folder = trained_ranker(spark, data_dir, BoostingParams(rounds=rounds))
    return spark.read.parquet(os.path.join(folder, "model", "curve"))


def split_feature_importance(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, top: int = 15) -> DataFrame:
    """The features the boosted ranker splits on most often (internal node counts)."""
    return importance_table(spark, trained_ranker(spark, data_dir, BoostingParams(rounds=rounds))[0], top)


def importance_table(spark: SparkSession, model: BoostedModel, top: int = 15) -> DataFrame:
    counts = sorted(model.split_counts().items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    return spark.createDataFrame([(i + 1, f, int(c)) for i, (f, c) in enumerate(counts)],
                                 "rank int, feature string, splits bigint")


# Gains that value a booking at five clicks, where 2^label - 1 makes it 31.
LINEAR_GAINS = {0: 0.0, 1: 1.0, 5: 5.0}


def custom_gain_ranker(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """The boosted ranker trained and measured with gains 0, 1 and 5 for none, click and booking."""
    return _test_scores(spark, data_dir, BoostingParams(rounds=rounds, gains=LINEAR_GAINS))


def boosted_ranker_early_stopping(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, patience: int = 500) -> DataFrame:
    """Plain boosting (no dropout) with early stopping on the held-out searches; keeps the best round.

    The best round and its validation NDCG are stored with the model.
    """
    return _test_scores(spark, data_dir, BoostingParams(rounds=rounds, dart=False, patience=patience))


def bagged_boosted_ranker(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """The boosted ranker with each tree fitted on a seeded random 75% of the training rows."""
    return _test_scores(spark, data_dir, BoostingParams(rounds=rounds, subsample=0.75))


MODELS = ("boost_tree", "lambdarank")


def prepare_ranking_splits(spark: SparkSession, data_dir: str, seed: int = SEED, folder: str | None = None) -> DataFrame:
    """Build the 69-feature table, split train searches 85/15 and store the three splits.

    The splits are stored partitioned by split name with the feature names
    and categorical list beside them; a later run starts from them alone.
    """
    from clicklens.sources.store import read_splits
    folder = folder or os.path.join(run_folder(spark, "prepare_ranking_splits"), "splits")
    store_splits(spark, data_dir, folder, seed)
    table, meta = read_splits(spark, folder)
    return table.groupBy("split").agg(F.count_distinct(S.GROUP).alias("searches"), F.count(F.lit(1)).alias("rows")) \
        .withColumn("features", F.lit(len(meta["features"])))


def store_splits(spark: SparkSession, data_dir: str, folder: str, seed: int = SEED, honest_rates: bool = False) -> None:
    """Store the feature table in its three splits.

    With ``honest_rates`` the hotel rates are learnt from the training searches alone, so outcomes of
    validation searches do not reach any feature.
    """
    from clicklens.operators.features import feature_table
    from clicklens.sources.store import write_splits
    train, test = read_logs(spark, data_dir)
    split = D.group_split_column(train, 0.85, seed)
    learnt = train.where(split == "train") if honest_rates else None
    table = feature_table(train, test, rate_rows=learnt)
    rows = table.withColumn("split", F.when(F.col("log") == "test", F.lit("test")).otherwise(split)).drop("log")
    write_splits(spark, folder, rows, S.full_features(), S.CATEGORICAL_FEATURES)


def leak_free_splits(spark: SparkSession, data_dir: str, seed: int = SEED, folder: str | None = None) -> DataFrame:
    """Store the three splits with rates learnt from training searches only; return every item's rates."""
    from clicklens.sources.store import read_splits
    folder = folder or os.path.join(run_folder(spark, "leak_free_splits"), "splits")
    store_splits(spark, data_dir, folder, seed, honest_rates=True)
    table, _ = read_splits(spark, folder)
    return table.select("split", S.GROUP, S.ITEM, *S.rate_features()).distinct()


def _validate_job(model: str, rounds: int) -> None:
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; choose one of {MODELS}")
    if rounds < 1:
        raise ValueError("rounds must be at least 1")


def _rank_and_write(spark: SparkSession, scored: DataFrame, folder: str, model: str) -> DataFrame:
    ranked = R.rank_within_group(scored, "score").withColumn("rank", F.col("rank").cast("int"))
    stored = os.path.join(folder, "ranked")
    ranked.select(S.GROUP, S.ITEM, "score", "rank").write.mode("overwrite").parquet(stored)
    ranked = spark.read.parquet(stored)
    write_ranking(ranked, os.path.join(folder, "rankings"), model)
    return ranked.select(S.GROUP, S.ITEM, "rank")


def _boost_from_splits(spark: SparkSession, splits: str, state: str, params: BoostingParams,
                       stop_after: int | None = None) -> tuple[BoostedModel, DataFrame, list[str]]:
    from clicklens.sources.store import read_splits
    table, meta = read_splits(spark, splits)
    feats = meta["features"]
    tr = table.where(F.col("split") == "train").drop("split")
    va = table.where(F.col("split") == "validation").drop("split")
    te = table.where(F.col("split") == "test").drop("split")
    ranker = BoostedRanker(params, feats, state, meta.get("categorical"))
    model = ranker.fit(spark, tr, va, training_partitions(spark), stop_after=stop_after)
    return model, te, feats


def train_boosted_ranker_job(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, model: str = "boost_tree",
                             seed: int = SEED) -> DataFrame:
    """The main job: features and splits from both logs, a boosted ranker, the ranking file.

    Arguments are validated before any work. The learning curve and the
    feature split counts are stored beside the ranking.
    """
    _validate_job(model, rounds)
    params = BoostingParams(rounds=rounds, seed=seed)
    params.validate()
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "train_boosted_ranker_job")
    splits = os.path.join(folder, "splits")
    store_splits(spark, data_dir, splits, seed)
    fitted, te, _ = _boost_from_splits(spark, splits, os.path.join(folder, "state"), params)
    fitted.save(spark, os.path.join(folder, "model"))
    fitted.curve_table(spark).write.mode("overwrite").parquet(os.path.join(folder, "learning_curve"))
    importance_table(spark, fitted, 10_000).write.mode("overwrite").parquet(os.path.join(folder, "split_counts"))
    return _rank_and_write(spark, score_test(fitted, te), folder, model)


def resume_ranking_after_stop(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, seed: int = SEED,
                              stop_at: int | None = None) -> DataFrame:
    """Restart the ranking job from stored splits and model state after a stop.

    A first run stores the splits and stops part-way through training
    (``stop_at``, half the rounds by default); the restart reads only the
    stored splits and state, resumes from the last stored round and writes
    the ranking. Missing splits or feature names fail the restart.
    """
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "resume_ranking_after_stop")
    splits = os.path.join(folder, "splits")
    state = os.path.join(folder, "state")
    store_splits(spark, data_dir, splits, seed)
    params = BoostingParams(rounds=rounds, seed=seed)
    _boost_from_splits(spark, splits, state, params, stop_after=stop_at or max(1, rounds // 2))
    return resume_from_state(spark, splits, state, folder, params)


def resume_from_state(spark: SparkSession, splits: str, state: str, folder: str, params: BoostingParams) -> DataFrame:
    """Finish training from stored splits and state, then rank the stored test split."""
    fitted, te, _ = _boost_from_splits(spark, splits, state, params)
    return _rank_and_write(spark, score_test(fitted, te), folder, "boost_tree")


# ---------------------------------------------------------------- stored models


def stored_ensemble_example(spark: SparkSession):
    """A three-tree ensemble of single splits, in the stored node-table form.

    Tree 1 (weight 1): 0.5 if prop_location_score2 > 0.1, else -0.5, NULL to the else side.
    Tree 2 (weight 0.5): 0.2 if price_usd <= 120, else -0.1.
    Tree 3 (weight 1): 0.3 if promotion_flag = 1, else 0.
    """
    from clicklens.operators import trees as TR
    rows = [
        (0, 0, False, "prop_location_score2", 0.1, 1, 2, 0.0, True, None),
        (0, 1, True, None, None, None, None, -0.5, True, None),
        (0, 2, True, None, None, None, None, 0.5, True, None),
        (1, 0, False, "price_usd", 120.0, 1, 2, 0.0, False, None),
        (1, 1, True, None, None, None, None, 0.2, True, None),
        (1, 2, True, None, None, None, None, -0.1, True, None),
        (2, 0, False, "promotion_flag", 0.5, 1, 2, 0.0, True, None),
        (2, 1, True, None, None, None, None, 0.0, True, None),
        (2, 2, True, None, None, None, None, 0.3, True, None),
    ]
    return (spark.createDataFrame(rows, TR.NODE_SCHEMA),
            spark.createDataFrame([(0, 1.0), (1, 0.5), (2, 1.0)], TR.WEIGHT_SCHEMA))


def score_stored_ensemble(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Score rows with the ensemble stored at ``path`` (nodes and weights tables)."""
    from clicklens.operators import trees as TR
    trees, weights = TR.from_tables(spark.read.parquet(os.path.join(path, "nodes")),
                                    spark.read.parquet(os.path.join(path, "weights")))
    return TR.score_ensemble(rows, trees, weights)


def score_boosted_ranker(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every test impression with a stored tree ensemble (the example one by default)."""
    if model_path is None:
        model_path = os.path.join(run_folder(spark, "score_boosted_ranker"), "ensemble")
        nodes, weights = stored_ensemble_example(spark)
        nodes.write.mode("overwrite").parquet(os.path.join(model_path, "nodes"))
        weights.write.mode("overwrite").parquet(os.path.join(model_path, "weights"))
    test = read_test(spark, data_dir)
    return score_stored_ensemble(spark, test, model_path).select(S.GROUP, S.ITEM, "price_usd", "score")


SCORE_BOOSTED_RANKER_SQL = """
SELECT srch_id, prop_id, price_usd,
       CAST(1.0 * CASE WHEN prop_location_score2 > 0.1 THEN 0.5 ELSE -0.5 END
       + 0.5 * CASE WHEN price_usd <= 120 THEN 0.2 ELSE -0.1 END
       + 1.0 * CASE WHEN promotion_flag = 1 THEN 0.3 ELSE 0.0 END AS DOUBLE) AS score
FROM test_impressions
"""


def stored_network_example(spark: SparkSession):
    """A 3-2-1 network in the stored layer-table form.

    h1 = max(0, 0.5 x1 - 0.2 x2 + 1.0 x3 - 0.5); h2 = max(0, -0.3 x1 + 0.4 x2 + 0.1);
    score = 1.5 h1 - 2.0 h2 + 0.25, with x1 = prop_starrating, x2 = prop_location_score1,
    x3 = promotion_flag.
    """
    import numpy as np
    from clicklens.operators.neural import NetworkModel
    layers = [{"W": np.array([[0.5, -0.2, 1.0], [-0.3, 0.4, 0.0]]), "b": np.array([-0.5, 0.1]), "act": "relu"},
              {"W": np.array([[1.5, -2.0]]), "b": np.array([0.25]), "act": "linear"}]
    return NetworkModel(["prop_starrating", "prop_location_score1", "promotion_flag"], layers)


def score_network(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every test impression with stored network weights (the example ones by default)."""
    from clicklens.operators.neural import NetworkModel
    if model_path is None:
        model_path = os.path.join(run_folder(spark, "score_network"), "network")
        stored_network_example(spark).save(spark, model_path)
    model = NetworkModel.load(spark, model_path)
    return model.score(read_test(spark, data_dir)).select(S.GROUP, S.ITEM, "score")


SCORE_NETWORK_SQL = """
SELECT srch_id, prop_id,
       1.5 * greatest(0.0, 0.5 * prop_starrating - 0.2 * prop_location_score1 + 1.0 * promotion_flag - 0.5)
       - 2.0 * greatest(0.0, -0.3 * prop_starrating + 0.4 * prop_location_score1 + 0.1) + 0.25 AS score
FROM test_impressions
"""


# ---------------------------------------------------------------- neural rankers


def _standardized(spark: SparkSession, parts: dict[str, DataFrame], features: list[str], stats_path: str):
    pooled = None
    for df in parts.values():
        sel = df.select(*features)
        pooled = sel if pooled is None else pooled.unionByName(sel)
    D.fit_standardizer(pooled, features).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    return {k: D.apply_standardizer(df, stats, features) for k, df in parts.items()}


def _neural(spark: SparkSession, data_dir: str, name: str, params, features: list[str] | None = None):
    from clicklens.operators.neural import NetworkModel, fit_network
    folder = run_folder(spark, name)
    tr, va, te = default_splits(spark, data_dir)
    feats = features or S.default_features()
    z = _standardized(spark, {"train": tr.unionByName(va), "test": te}, feats, os.path.join(folder, "scaling"))
    model = fit_network(spark, z["train"], feats, params, training_partitions(spark))
    model.save(spark, os.path.join(folder, "model"))
    reloaded = NetworkModel.load(spark, os.path.join(folder, "model"))
    return reloaded, z, folder


def _per_item(net, rows: DataFrame, item: str = S.ITEM) -> DataFrame:
    """One score per distinct (search, hotel)."""
    return net.score(rows, keep=[S.GROUP, item]).groupBy(S.GROUP, F.col(item).alias(S.ITEM)).agg(F.max("score").alias("score"))


def fit_ranknet(spark: SparkSession, data_dir: str) -> DataFrame:
    """RankNet: one hidden layer of 100 ReLU units, all unequal-label pairs, Adam, one epoch."""
    from clicklens.operators.neural import NetworkParams
    model, z, _ = _neural(spark, data_dir, "fit_ranknet", NetworkParams(hidden=(100,), activations=("relu",), epochs=1))
    return _per_item(model, z["test"])


LAMBDARANK_NETWORK = dict(hidden=(128, 256), activations=("relu", "relu"), epochs=5, lambda_weights=True)


def fit_lambdarank_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """LambdaRank network: hidden layers 128 and 256, ReLU, Adam, five epochs, NDCG-weighted pairs."""
    from clicklens.operators.neural import NetworkParams
    model, z, _ = _neural(spark, data_dir, "fit_lambdarank_network", NetworkParams(**LAMBDARANK_NETWORK))
    return _per_item(model, z["test"])


def train_neural_ranker_job(spark: SparkSession, data_dir: str, seed: int = SEED, model: str = "lambdarank") -> DataFrame:
    """The alternative job: 69 standardized features, the LambdaRank network, the ranking file.

    Scaling statistics (fitted on train, validation and test together) are
    stored for reuse; validation NDCG@5 is reported beside the ranking.
    """
    from clicklens.operators.neural import NetworkParams, fit_network
    from clicklens.sources.store import read_splits
    _validate_job(model, 1)
    params = NetworkParams(**LAMBDARANK_NETWORK, seed=seed)
    params.validate()
    folder = run_folder(spark, "train_neural_ranker_job")
    splits = os.path.join(folder, "splits")
    store_splits(spark, data_dir, splits, seed)
    table, meta = read_splits(spark, splits)
    feats = meta["features"]
    parts = {s: table.where(F.col("split") == s) for s in ("train", "validation", "test")}
    z = _standardized(spark, parts, feats, os.path.join(folder, "scaling"))
    net = fit_network(spark, z["train"], feats, params, training_partitions(spark))
    net.save(spark, os.path.join(folder, "model"))
    val = _per_item(net, z["validation"]).join(
        z["validation"].groupBy(S.GROUP, S.ITEM).agg(F.max(S.LABEL).alias(S.LABEL)), [S.GROUP, S.ITEM])
    v = R.mean_ndcg(R.group_dcg(val, [F.desc("score"), F.asc(S.ITEM)], k=5)).first()
    write_json(spark, os.path.join(folder, "validation.json"), {"ndcg@5": v["mean_ndcg"], "searches": v["searches"]})
    return _rank_and_write(spark, _per_item(net, z["test"]), folder, model)


def feature_sets() -> dict[str, list[str]]:
    """The default features alone, with each optional group, and with all of them."""
    base = S.default_features()
    return {"base": base, "rates": base + S.rate_features(), "statistics": base + S.item_stat_features(),
            "composites": base + S.composite_features(), "all": S.full_features()}


def validation_ndcg(net, rows: DataFrame) -> float:
    """Mean NDCG@5 of a network's ranking of labelled searches."""
    labels = rows.groupBy(S.GROUP, S.ITEM).agg(F.max(S.LABEL).alias(S.LABEL))
    scored = _per_item(net, rows).join(labels, [S.GROUP, S.ITEM])
    return R.mean_ndcg(R.group_dcg(scored, [F.desc("score"), F.asc(S.ITEM)], k=5)).first()["mean_ndcg"]


def compare_feature_groups(spark: SparkSession, data_dir: str, sets: dict[str, list[str]] | None = None, seed: int = SEED) -> DataFrame:
    """Train the LambdaRank network once per feature set and rank the test searches with each.

    All sets share one stored feature table and its scaling. The number of features and the
    validation NDCG@5 of every set are stored beside the rankings.
    """
    from clicklens.operators.neural import NetworkParams, fit_network
    from clicklens.sources.store import read_splits
    folder = run_folder(spark, "compare_feature_groups")
    store_splits(spark, data_dir, os.path.join(folder, "splits"), seed)
    table, meta = read_splits(spark, os.path.join(folder, "splits"))
    parts = {s: table.where(F.col("split") == s) for s in ("train", "validation", "test")}
    z = _standardized(spark, parts, meta["features"], os.path.join(folder, "scaling"))
    quality = []
    for name, features in (sets or feature_sets()).items():
        net = fit_network(spark, z["train"], features, NetworkParams(**LAMBDARANK_NETWORK, seed=seed), training_partitions(spark))
        quality.append((name, len(features), validation_ndcg(net, z["validation"])))
        ranked = R.rank_within_group(_per_item(net, z["test"]), "score")
        ranked.select(S.GROUP, S.ITEM, F.col("rank").cast("int")).write.parquet(os.path.join(folder, "rankings", f"feature_set={name}"))
    spark.createDataFrame(quality, "feature_set string, features int, validation_ndcg double").write.parquet(os.path.join(folder, "comparison"))
    return spark.read.parquet(os.path.join(folder, "rankings")).select("feature_set", S.GROUP, S.ITEM, "rank")


def sentinel_network_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration run: second cleaning recipe, one-epoch LambdaRank network on all labelled rows.

    Inputs are z-scored before the network (prices reach the millions and
    the hotel id is a feature). Scored and evaluated in sample; the in-sample
    NDCG@5 is stored beside the scores.
    """
    from clicklens.operators.neural import NetworkParams, fit_network
    from clicklens.sources.logs import read_train
    folder = run_folder(spark, "sentinel_network_training_run")
    raw = read_train(spark, data_dir)
    cleaned = C.clean_sentinel(raw.withColumn("_pos", F.col("position"))).withColumn("_item", F.col(S.ITEM))
    feats = [c for c in cleaned.columns if c not in (S.GROUP, S.LABEL, "_pos", "_item")]
    z = _standardized(spark, {"all": cleaned}, feats, os.path.join(folder, "scaling"))["all"]
    z = z.withColumn("position", F.col("_pos")).withColumn(S.ITEM + "_key", F.col("_item"))
    params = NetworkParams(**{**LAMBDARANK_NETWORK, "epochs": 1})
    net = fit_network(spark, z, feats, params, training_partitions(spark),
                      rank_order=[F.asc("position"), F.asc(S.ITEM + "_key")])
    scored = _per_item(net, z, S.ITEM + "_key")
    labels = cleaned.groupBy(S.GROUP, S.ITEM).agg(F.max(S.LABEL).alias(S.LABEL))
    ev = R.mean_ndcg(R.group_dcg(scored.join(labels, [S.GROUP, S.ITEM]), [F.desc("score"), F.asc(S.ITEM)], k=5)).first()
    write_json(spark, os.path.join(folder, "in_sample.json"), {"ndcg@5": ev["mean_ndcg"]})
    return scored
