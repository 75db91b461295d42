"""Model configurations: loading one row and checking every row.

A configuration names the ordered features, the window size N, the staleness
limit S, the year used for age, the per-feature scaling and the model weights.
It is a small fixed table; the one row a job scores with is read to the Spark
driver and folded into the plan as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.series import daily_feature_columns, feature_column


@dataclass(frozen=True)
class ModelConfig:
    config_id: int
    name: str
    features: tuple[str, ...]
    window_size: int
    max_data_staleness: int
    deep_learning: bool
    as_of_year: int
    center: tuple[float, ...]
    scale: tuple[float, ...]
    model_kind: str
    weights: tuple[float, ...]
    bias: float
    hidden_weights: tuple[float, ...] | None = None
    hidden_bias: tuple[float, ...] | None = None

    @property
    def columns(self) -> list[str]:
        """Daily-table columns of the features, in configured order."""
        return [feature_column(f) for f in self.features]

    @property
    def n_features(self) -> int:
        return len(self.features)

    @staticmethod
    def from_row(row) -> "ModelConfig":
        d = row.asDict()

        def tup(x):
            return None if x is None else tuple(float(v) for v in x)

        return ModelConfig(
            config_id=int(d["config_id"]),
            name=d["name"],
            features=tuple(d["features"]),
            window_size=int(d["window_size"]),
            max_data_staleness=int(d["max_data_staleness"]),
            deep_learning=bool(d["deep_learning"]),
            as_of_year=int(d["as_of_year"]),
            center=tup(d["center"]),
            scale=tup(d["scale"]),
            model_kind=d["model_kind"],
            weights=tup(d["weights"]),
            bias=float(d["bias"]),
            hidden_weights=tup(d.get("hidden_weights")),
            hidden_bias=tup(d.get("hidden_bias")),
        )


class InvalidConfigError(ValueError):
    """Raised when a job is asked to score with a configuration that fails its checks."""


def config_problems() -> Column:
    """Sorted problem codes of a model_configs row (empty when usable)."""
    known = F.array(*[F.lit(c) for c in daily_feature_columns()])
    f = F.size("features")
    n = F.col("window_size")
    kind = F.col("model_kind")
    hidden_n = F.size("hidden_bias")
    unknown = F.transform(
        F.filter(
            "features",
            lambda x: ~F.array_contains(known, F.regexp_replace(x, r"\.", "_")),
        ),
        lambda x: F.concat(F.lit("unknown_feature:"), x),
    )

    def code(cond: Column, name: str) -> Column:
        return F.when(cond, F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))

    weights_bad = F.when(kind == "mlp", F.size("weights") != F.coalesce(hidden_n, F.lit(-1))).otherwise(
        F.size("weights") != n * f
    )
    hidden_bad = (kind == "mlp") & (
        F.col("hidden_weights").isNull()
        | F.col("hidden_bias").isNull()
        | (F.size("hidden_weights") != hidden_n * n * f)
    )
    all_codes = F.concat(
        unknown,
        code(F.size("center") != f, "center_length"),
        code(F.size("scale") != f, "scale_length"),
        code(F.exists("scale", lambda x: x == 0), "zero_scale"),
        code(n < 1, "window_size"),
        code(F.col("max_data_staleness") < 0, "staleness"),
        code(F.coalesce(weights_bad, F.lit(True)), "weights_length"),
        code(F.coalesce(hidden_bad, F.lit(True)), "hidden_length"),
    )
    return F.array_sort(all_codes)


def check_model_configs(configs: DataFrame) -> DataFrame:
    """One row per configuration: config_id, problems (sorted codes), valid."""
    return configs.select(
        "config_id", config_problems().alias("problems")
    ).withColumn("valid", F.size("problems") == 0)


def load_config(configs: DataFrame, config_id: int, check: bool = True) -> ModelConfig:
    """Read one configuration, refusing it when :func:`check_model_configs` rejects it."""
    rows = (
        configs.filter(F.col("config_id") == config_id)
        .withColumn("problems", config_problems())
        .collect()
    )
    if not rows:
        raise InvalidConfigError(f"no model configuration with id {config_id}")
    row = rows[0]
    if check and row["problems"]:
        raise InvalidConfigError(
            f"model configuration {config_id} is not usable: {', '.join(row['problems'])}"
        )
    return ModelConfig.from_row(row)


def valid_configs(configs: DataFrame) -> list[ModelConfig]:
    """All configurations that pass the checks, in id order."""
    rows = (
        configs.withColumn("problems", config_problems())
        .filter(F.size("problems") == 0)
        .orderBy("config_id")
        .collect()
    )
    return [ModelConfig.from_row(r) for r in rows]
