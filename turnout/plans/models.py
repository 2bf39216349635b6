"""Regression models for donations per view, live attendance and household retention."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.addresses import HOUSEHOLD_COLUMNS, traceable_rows
from turnout.operators.least_squares import INTERCEPT, Moments
from turnout.plans.donations import totals_per_date
from turnout.plans.viewing import read_metrics
from turnout.settings import HOME_COUNTRY, PROGRAMME_START
from turnout.sources.tables import read_table
from turnout.workspace import materialize, create_small_dataframe

# Models are trained on data before this date and predict from this date onwards.
PREDICTION_CUTOFF = date(2021, 7, 1)
RETURN_WINDOW_DAYS = 180


def fit_donations_to_views(metrics: DataFrame, donations: DataFrame) -> DataFrame:
    """Estimate dollars per view for each platform by ordinary least squares over event dates with donations.

    Coefficients and r_squared are null if the fit is not unique. r_squared is also null if all dates have the
    same donation total.
    """
    platforms = ["zoom", "youtube", "facebook"]
    views = (
        metrics.fillna(0, platforms)
        .groupBy("event_date")
        .agg(*[F.sum(name).alias(name) for name in platforms])
    )
    daily_totals = views.join(totals_per_date(donations), "event_date").withColumn(
        "cents", F.expr("bigint(donations * 100)")
    )
    moments = Moments(daily_totals, platforms, "cents")
    fit = moments.fit(platforms)
    baseline = moments.fit([])
    r_squared = (
        float(1 - fit.squared_error / baseline.squared_error)
        if fit and baseline.squared_error
        else None
    )
    rows = [
        (
            term,
            float(fit.coefficients[term] / 100) if fit else None,
            moments.rows,
            r_squared,
        )
        for term in [INTERCEPT, *platforms]
    ]
    schema = "term string, coefficient double, observations bigint, r_squared double"
    return create_small_dataframe(metrics.sparkSession, rows, schema)


def donation_drivers_fit(
    spark: SparkSession, data_dir: str, start: date = PROGRAMME_START
) -> DataFrame:
    """Estimate the donation amount in dollars associated with one additional view on each platform."""
    return fit_donations_to_views(
        read_metrics(spark, data_dir, start), read_table(spark, data_dir, "donations")
    )


def predict_live_viewers(metrics: DataFrame, cutoff: date) -> DataFrame:
    """Predict live viewers for events on or after ``cutoff``, training on earlier events.

    ``predicted`` is registrants times an attendance rate with a linear time trend and a weekend effect. Each
    effect is shrunk according to its support in the training data. Without either effect, the rate is historical
    viewers divided by historical registrants. Without training data, it defaults to 1.
    """
    columns = ["event_date", "name", "registered", "zoom"]
    date_features = {
        "days": F.datediff("event_date", F.lit(cutoff)),
        "weekend": F.expr("int(weekday(event_date) >= 5)"),
    }
    events = (
        metrics.select(*columns)
        .dropna(subset=["registered", "zoom"])
        .distinct()
        .withColumns(date_features)
    )
    training_events = events.filter("days < 0 AND registered > 0")
    rates = training_events.withColumn(
        "per_million", F.expr("bigint(round(1e6 * zoom / registered))")
    )
    moments = Moments(rates, list(date_features), "per_million", weight="registered")
    coefficients = (
        moments.shrunken_fit(list(date_features)) if moments.rows else {INTERCEPT: 1e6}
    )
    rate_sql = " + ".join(
        f"{value / 1e6}D * {term}" for term, value in coefficients.items()
    )
    scoring_events = events.filter("days >= 0").withColumn(INTERCEPT, F.lit(1))
    return scoring_events.selectExpr(
        *columns, f"greatest(registered, 0) * greatest({rate_sql}, 0D) AS predicted"
    )


def live_viewers_model(
    spark: SparkSession,
    data_dir: str,
    start: date = PROGRAMME_START,
    cutoff: date = PREDICTION_CUTOFF,
) -> DataFrame:
    """Predict live viewers for each event on or after the cutoff from its registrant count and date."""
    return predict_live_viewers(read_metrics(spark, data_dir, start), cutoff)


def _aggregate_history(as_of_date: date) -> Column:
    """Build an aggregate expression for a household's features before ``as_of_date`` and its ``returned`` label.

    Activity is collected as distinct weeks, so the set size is bounded by the date range, not the row count.
    """
    days_ago = f"datediff(DATE '{as_of_date}', event_date)"
    return F.expr(f"""struct(
            min(IF({days_ago} > 0, {days_ago}, NULL)) AS idle_days,
            max(IF({days_ago} > 0, {days_ago}, NULL)) div 30 AS known_months,
            size(collect_set(IF({days_ago} > 0, {days_ago} div 7, NULL))) AS active_weeks,
            bool_or({days_ago} BETWEEN {1 - RETURN_WINDOW_DAYS} AND 0) AS returned
        )""")


_RETURN_FEATURES = {
    "idle": "sqrt(idle_days)",
    "known": "log1p(known_months)",
    "active": "log(active_weeks)",
}


def _fit_return_log_odds(histories: DataFrame) -> str:
    """Fit a logistic regression and return a SQL expression for the log odds that a household returns.

    Households with identical features are aggregated into one weighted training row.
    """
    # Smooth labels away from 0 and 1 so the coefficients stay finite even if all households have the same outcome.
    smoothed_label = F.expr("0.0005 + 0.999 * avg(double(returned)) AS label")
    training_data = histories.groupBy("idle_days", "known_months", "active_weeks").agg(
        smoothed_label, F.count("*").alias("weight")
    )
    training_data = materialize(
        training_data.withColumns(
            {name: F.expr(feature) for name, feature in _RETURN_FEATURES.items()}
        )
    )
    if training_data.isEmpty():
        return "0D"
    vectors = VectorAssembler(
        inputCols=list(_RETURN_FEATURES), outputCol="features"
    ).transform(training_data)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-4, tol=1e-4
    ).fit(vectors)
    terms = [
        f"{value:.6f}D * {feature}"
        for value, feature in zip(model.coefficients, _RETURN_FEATURES.values())
    ]
    return " + ".join([f"{model.intercept:.6f}D", *terms])


def predict_household_returns(registrations: DataFrame, cutoff: date) -> DataFrame:
    """Compute the return probability and actual outcome for each household seen before ``cutoff``.

    Expects the output of ``traceable_rows``. The model is trained on a snapshot taken ``RETURN_WINDOW_DAYS``
    earlier, so the label window ends before the cutoff and later rows cannot leak into the predictions.
    """
    training_cutoff = cutoff - timedelta(RETURN_WINDOW_DAYS)
    histories = materialize(
        registrations.groupBy(*HOUSEHOLD_COLUMNS)
        .agg(
            _aggregate_history(training_cutoff).alias("earlier"),
            _aggregate_history(cutoff).alias("latest"),
        )
        .filter("latest.idle_days IS NOT NULL")
    )
    log_odds_sql = _fit_return_log_odds(
        histories.select("earlier.*").filter("idle_days IS NOT NULL")
    )
    scoring_data = histories.select(*HOUSEHOLD_COLUMNS, "latest.*")
    return scoring_data.selectExpr(
        *HOUSEHOLD_COLUMNS,
        "returned",
        f"1 / (1 + exp(-({log_odds_sql}))) AS probability",
    )


def household_return_model(
    spark: SparkSession,
    data_dir: str,
    home_country: str = HOME_COUNTRY,
    cutoff: date = PREDICTION_CUTOFF,
) -> DataFrame:
    """Score how likely each household seen before the cutoff is to register again within ``RETURN_WINDOW_DAYS``."""
    return predict_household_returns(
        traceable_rows(read_table(spark, data_dir, "registrations"), home_country),
        cutoff,
    )
