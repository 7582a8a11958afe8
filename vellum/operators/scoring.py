"""Which accounts look inactive: a held-out model over audit activity features.

Features come only from audit rows matched to the account through its aliases
(as in user activity) and from the account's own columns other than ``active``.
A logistic regression (Spark ML, distributed) is trained k times; every
account is scored by the model that did not see its fold, so each labelled
account's score is held out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.keys import match_key
from vellum.functions.keys import whole_days_between
from vellum.operators.identity import USER_OBJECT
from vellum.session import ensure_checkpoint_dir

EVENT_TYPES = (0, 1, 2, 3, 4, 5)


def activity_features(accounts: DataFrame, aliases: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per account: numeric activity and profile features plus the label."""
    as_of = audit.agg(F.max("event_logged_date")).scalar()
    a = audit.filter((F.col("object_type") == USER_OBJECT) & F.col("object_name").isNotNull())
    et, ts = F.col("event_type"), F.col("event_logged_date")
    per_key = a.groupBy(match_key("object_name").alias("k")).agg(
        *[F.count_if(et == t).alias(f"n{t}") for t in EVENT_TYPES],
        F.max(ts).alias("last_ts"), F.min(ts).alias("first_ts"),
        F.max(F.when(et == 3, ts)).alias("last_login"))
    keys = (aliases.filter(F.col("MatchName").isNotNull())
            .select("uid", match_key("MatchName").alias("k")).distinct())
    per_uid = keys.join(per_key, "k").groupBy("uid").agg(
        *[F.sum(f"n{t}").alias(f"n{t}") for t in EVENT_TYPES],
        F.max("last_ts").alias("last_ts"), F.min("first_ts").alias("first_ts"),
        F.max("last_login").alias("last_login"))
    j = accounts.join(per_uid, "uid", "left").withColumn("as_of", as_of)

    def age(c):  # a missing date has a flag of its own below
        return F.coalesce(whole_days_between(F.col(c), F.col("as_of")).cast("double"), F.lit(0.0))

    feats = [F.log1p(F.coalesce(F.col(f"n{t}"), F.lit(0))).alias(f"f_n{t}") for t in EVENT_TYPES]
    feats += [
        age("last_ts").alias("f_since_last"), age("last_login").alias("f_since_login"),
        age("first_ts").alias("f_since_first"),
        F.col("last_ts").isNull().cast("double").alias("f_never_seen"),
        F.col("last_login").isNull().cast("double").alias("f_never_logged_in"),
        age("password_change").alias("f_password_age"),
        F.col("password_change").isNull().cast("double").alias("f_no_password_date"),
        F.col("email").isNull().cast("double").alias("f_no_email"),
        F.col("name").isNull().cast("double").alias("f_no_name"),
    ]
    return j.select("uid", F.when(F.col("active") == 0, 1.0).when(F.col("active") == 1, 0.0)
                    .alias("label"), *feats)


def inactive_account_scoring(features: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """(uid, inactive_score): out-of-fold probability that the account is inactive."""
    ensure_checkpoint_dir(features.sparkSession)
    cols = [c for c in features.columns if c.startswith("f_")]
    fold = F.pmod(F.xxhash64(F.col("uid"), F.lit(seed)), F.lit(folds))
    data = features.withColumn("fold", fold)
    # One materialised feature table (reliable checkpoint in the shared folder)
    # feeds all folds, so the audit joins run once, not once per model pass.
    data = VectorAssembler(inputCols=cols, outputCol="raw").transform(data).checkpoint()
    def fit(f: int):
        train = data.filter((F.col("fold") != f) & F.col("label").isNotNull())
        return LogisticRegression(featuresCol="raw", labelCol="label", regParam=0.01,
                                  standardization=True, maxIter=1000, tol=1e-6).fit(train)

    # The k fits are independent small distributed jobs: submit them together
    # (as Spark ML's tuning does with its parallelism setting).
    with ThreadPoolExecutor(max_workers=folds) as pool:
        models = list(pool.map(fit, range(folds)))
    parts = []
    for f, model in enumerate(models):
        scored = model.transform(data.filter(F.col("fold") == f))
        parts.append(scored.select("uid", F.round(vector_to_array("probability")[1], 6)
                                   .alias("inactive_score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
