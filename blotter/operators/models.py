"""Models over the cleaned complaints: a monthly volume forecast and a law-category classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import hour_of
from blotter.operators.lookup import stored
from blotter.operators.relational import count_by


def monthly_counts(typed: DataFrame) -> DataFrame:
    """Complaints per (borough, report year, month)."""
    return count_by(typed, "borough", F.year("report_date").alias("year"),
                    F.month("report_date").alias("month"))


def monthly_count_forecast(typed: DataFrame, first_year: int = 2006, last_year: int = 2015,
                           target_year: int = 2016) -> DataFrame:
    """Forecast each borough's monthly counts for ``target_year`` from the training years only.

    The yearly total of each borough follows a least-squares line over the training years; the
    forecast total is split over the months by each month's pooled share of all training rows
    (seasonality is shared across boroughs, which keeps it stable where counts are small). Every
    step is an aggregate over the per-(borough, year, month) counts.
    """
    history = monthly_counts(typed.where(F.year("report_date").between(first_year, last_year)))
    yearly = history.groupBy("borough", "year").agg(F.sum("n").alias("total"))
    level = yearly.groupBy("borough").agg(
        F.regr_slope(F.col("total").cast("double"), F.col("year").cast("double")).alias("slope"),
        F.regr_intercept(F.col("total").cast("double"), F.col("year").cast("double")).alias("icpt"),
        F.avg("total").alias("mean_total"))
    target = F.coalesce(F.col("icpt") + F.col("slope") * F.lit(float(target_year)),
                        F.col("mean_total"))
    season = history.groupBy("month").agg(F.sum("n").alias("month_n"))
    # Twelve rows at most, so the grand total is a window over a tiny table.
    shares = season.select("month", (F.col("month_n") / F.sum("month_n").over(Window.partitionBy()))
                           .alias("share"))
    months = level.select("borough", target.alias("target_total"),
                          F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    # Twelve month shares at most: a bounded broadcast.
    return (months.join(F.broadcast(shares), "month", "left")
            .select("borough", F.col("month").cast("int").alias("month"),
                    F.greatest(F.lit(0.0), F.col("target_total") * F.coalesce(F.col("share"),
                                                                                F.lit(0.0)))
                    .alias("forecast")))


def forecast_error(forecast: DataFrame, typed: DataFrame, target_year: int = 2016) -> DataFrame:
    """Mean absolute percentage error of a forecast against the actual counts of the year."""
    actual = (monthly_counts(typed.where(F.year("report_date") == target_year))
              .select("borough", F.col("month").cast("int").alias("month"), F.col("n").alias("actual")))
    joined = forecast.join(actual, ["borough", "month"], "inner").where(F.col("actual") > 0)
    return joined.agg(F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("mape"),
                      F.count(F.lit(1)).alias("cells"))


LAW_FEATURES_CATEGORICAL = ["borough", "premises", "location", "daypart_hour", "weekday", "month"]


def law_category_features(typed: DataFrame) -> DataFrame:
    """Time, place and premises of each cleaned complaint, with its law category."""
    return typed.select(
        "cmplnt_num", "law_category", "borough", "premises", "location",
        F.coalesce(hour_of(F.col("from_time")), F.lit(-1)).cast("string").alias("daypart_hour"),
        F.coalesce(F.weekday("report_date"), F.lit(-1)).cast("string").alias("weekday"),
        F.coalesce(F.month("report_date"), F.lit(-1)).cast("string").alias("month"),
        F.coalesce(F.col("latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(0.0)).alias("longitude"))


def predict_law_category(train: DataFrame, test: DataFrame, categorical: list[str],
                         numeric: tuple[str, ...] = (), max_iter: int = 50) -> DataFrame:
    """``test`` with the ``predicted`` law category and its ``probability``.

    A multinomial logistic regression on ``train``, every ``categorical`` text column one-hot
    encoded. Nulls and values that ``train`` doesn't have are a value of their own, so no row is lost.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    label = StringIndexer(inputCol="law_category", outputCol="label").fit(train)
    names = [f"{c}_vec" for c in categorical]
    steps = [StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
             OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=names, handleInvalid="keep"),
             VectorAssembler(inputCols=[*names, *numeric], outputCol="features"),
             LogisticRegression(maxIter=max_iter, regParam=0.01, family="multinomial")]
    scored = Pipeline(stages=steps).fit(label.transform(train)).transform(test)
    return (IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels).transform(scored)
            .select(*test.columns, "predicted", F.array_max(vector_to_array("probability")).alias("probability")))


def law_category_model(typed: DataFrame, held_out: float = 0.2, seed: int = 11,
                       max_iter: int = 50) -> DataFrame:
    """Train on 1 - held_out of the cleaned complaints and score the held-out rest.

    Returns one row per held-out complaint: its key, true and predicted category, and the
    predicted category's probability.
    """
    # Training passes over its input many times: store the features once.
    data = stored(law_category_features(typed))
    train, test = data.randomSplit([1.0 - held_out, held_out], seed=seed)
    scored = predict_law_category(train, test, LAW_FEATURES_CATEGORICAL, ("latitude", "longitude"), max_iter)
    return scored.select("cmplnt_num", "law_category", "predicted", "probability",
                         (F.col("law_category") == F.col("predicted")).alias("correct"))


INCIDENT_FEATURES = ["premises", "location", "borough", "precinct", "hour", "month"]


def law_category_model_metrics(incidents: DataFrame, test_year: int = 2016) -> DataFrame:
    """Precision and recall per law category on the incidents of ``test_year``, learned from the
    years before.

    Incidents without a reviewed category are left out. Premises are compared in upper case without
    outer spaces.
    """
    text = [F.col(c).cast("string").alias(c) for c in INCIDENT_FEATURES if c != "premises"]
    data = stored(incidents.where("law_category is not null")
                  .select("law_category", "year", F.upper(F.trim("premises")).alias("premises"), *text))
    scored = predict_law_category(data.where(F.col("year") < test_year), data.where(F.col("year") == test_year),
                                  INCIDENT_FEATURES)
    pairs = scored.groupBy("law_category", "predicted").agg(F.count("*").alias("n"))
    same = F.when(F.col("law_category") == F.col("predicted"), F.col("n")).otherwise(0)
    none = F.lit(0).cast("bigint")
    sides = (pairs.select("law_category", F.col("n").alias("a"), none.alias("p"), same.alias("c"))
             .unionByName(pairs.select(F.col("predicted").alias("law_category"), none.alias("a"), F.col("n").alias("p"), none.alias("c"))))
    totals = sides.groupBy("law_category").agg(F.sum("a").alias("n_actual"), F.sum("p").alias("n_predicted"), F.sum("c").alias("n_correct"))
    return totals.select("*", F.try_divide("n_correct", "n_predicted").alias("precision"),
                         F.try_divide("n_correct", "n_actual").alias("recall"))


def law_category_accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy overall and the share of the commonest category (the naive baseline)."""
    by_class = scored.groupBy("law_category").agg(F.count(F.lit(1)).alias("n"))
    total = scored.select(F.count(F.lit(1))).scalar()
    baseline = by_class.select(F.max("n")).scalar() / total
    return scored.agg(F.avg(F.col("correct").cast("double")).alias("accuracy"),
                      F.count(F.lit(1)).alias("scored"), baseline.alias("baseline"))
