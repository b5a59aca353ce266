"""Sensitivity of daytime demand suppression to irradiance and temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import has_variation
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_KEY

# The two features are collinear, and the fit is not unique, if 1 - r^2 between them is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_suppression(hours_with_weather: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit a least-squares regression of suppression on irradiance and temperature for each region.

    Coefficients are computed from the covariances. Residuals are aggregated in a second pass, because
    deriving the error from the same covariances loses precision when the fit is nearly exact.
    """
    examples = materialize(
        hours_with_weather.selectExpr(
            *REGION_KEY,
            "suppression_mw AS mw",
            "irradiance_wm2 AS sun",
            "temp_c AS temp",
        ).dropna()
    )
    covariance_pairs = [
        ("sun", "sun"),
        ("temp", "temp"),
        ("sun", "temp"),
        ("sun", "mw"),
        ("temp", "mw"),
    ]
    has_unique_solution = F.expr(
        f"inputs_vary AND det > {_COLLINEARITY_TOLERANCE} * sun_sun * temp_temp"
    )
    models = materialize(
        examples.groupBy(*REGION_KEY)
        .agg(
            F.count("*").alias("hours"),
            (has_variation("sun") & has_variation("temp")).alias("inputs_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in ("mw", "sun", "temp")),
            *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in covariance_pairs),
        )
        .filter(F.col("hours") >= min_hours)
        .withColumn("det", F.expr("sun_sun * temp_temp - sun_temp * sun_temp"))
        .withColumn("det", F.when(has_unique_solution, F.col("det")))
        .selectExpr(
            "*",
            "(sun_mw * temp_temp - temp_mw * sun_temp) / det AS mw_per_wm2",
            "(temp_mw * sun_sun - sun_mw * sun_temp) / det AS mw_per_c",
        )
        .selectExpr(
            *REGION_KEY,
            "hours",
            "mean_mw - mw_per_wm2 * mean_sun - mw_per_c * mean_temp AS intercept_mw",
            "mw_per_wm2",
            "mw_per_c",
        )
    )
    mse = F.expr("avg(pow(mw - intercept_mw - mw_per_wm2 * sun - mw_per_c * temp, 2))")
    return (
        examples.join(models, REGION_KEY)
        .groupBy(*models.columns)
        .agg(
            F.sqrt(mse).alias("rmse_mw"),
            F.when(has_variation("mw"), 1 - F.try_divide(mse, F.var_pop("mw"))).alias(
                "r_squared"
            ),
        )
    )
