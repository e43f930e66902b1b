"""Per-environment settings, with no fallback between environments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tenantlake.errors import SettingError
from tenantlake.functions.columns import first_matching_label, is_non_empty

# Config keys required in every environment.
LOG_DESTINATION = "LOG_FUNCTION_URL"
CLIENT_ID = "SP_ClientID"
DEPLOYMENT_ID = "devops_provisioning_pipeline_id"
REQUIRED_KEYS = (LOG_DESTINATION, CLIENT_ID, DEPLOYMENT_ID)


def resolve_settings(
    env_config: DataFrame, keys: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Resolve the value and status of each key per environment.

    The status is OK if there is exactly one distinct non-empty value, else MISSING or AMBIGUOUS.
    """
    is_candidate = (col("config_key") == col("wanted")) & is_non_empty("config_value")
    candidate = when(is_candidate, col("config_value"))
    min_value = F.min(candidate)
    max_value = F.max(candidate)
    status = first_matching_label(
        {"MISSING": min_value.isNull(), "OK": min_value == max_value}, "AMBIGUOUS"
    )
    return (
        env_config.filter(col("environment").isNotNull())
        .withColumn("wanted", explode(lit(list(keys))))
        .groupBy("environment", "wanted")
        .agg(when(min_value == max_value, min_value).alias("value"), status)
        .toDF("environment", "config_key", "config_value", "status")
    )


def setting(env_config: DataFrame, environment: str, key: str) -> str:
    """Return a setting's value, raising ``SettingError`` if it is missing or ambiguous."""
    env_settings = env_config.filter(col("environment") == environment)
    resolved = resolve_settings(env_settings, [key]).first()
    status = resolved.status if resolved else "MISSING"
    if status != "OK":
        raise SettingError(f"{key} is {status.lower()} in environment {environment}")
    return resolved.config_value


def pivot_settings(
    env_config: DataFrame, keys_by_column: Mapping[str, str]
) -> DataFrame:
    """Pivot settings to one row per environment, taking the maximum value of each key.

    ``keys_by_column`` maps output column names to config keys.
    """
    aggregates = [
        F.max(when(col("config_key") == key, col("config_value"))).alias(name)
        for name, key in keys_by_column.items()
    ]
    return (
        env_config.filter(col("environment").isNotNull())
        .groupBy("environment")
        .agg(*aggregates)
    )
