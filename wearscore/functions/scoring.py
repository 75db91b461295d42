"""Scaling and model-scoring expressions over feature arrays.

Weights and scaling arrays are plan literals, so scoring is a built-in
higher-order expression evaluated on the executors with no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def float_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<float>")


def scale(features: Column, center: Sequence[float], scale_: Sequence[float]) -> Column:
    """(x - center) / scale per element, in feature order."""
    c, s = double_array(center), double_array(scale_)
    return F.transform(features, lambda x, i: (x - F.get(c, i)) / F.get(s, i))


def dot(vector: Column, weights: Column, zero: Column) -> Column:
    return F.aggregate(F.zip_with(vector, weights, lambda a, b: a * b), zero, lambda acc, x: acc + x)


def linear_score(vector: Column, weights: Sequence[float], bias: float) -> Column:
    """bias + sum_i weights[i] * vector[i], in double precision."""
    return dot(vector, double_array(weights), F.lit(0.0).cast("double")) + F.lit(float(bias))


def linear_score_float32(vector: Column, weights: Sequence[float], bias: float) -> Column:
    """The linear score computed in single precision, as a mobile runtime does."""
    v32 = vector.cast("array<float>")
    acc = dot(v32, float_array(weights), F.lit(0.0).cast("float"))
    return (acc + F.lit(float(bias)).cast("float")).cast("float")


def network_score(vector: Column, layers: Sequence[tuple[Sequence[float], Sequence[float]]], dtype: str = "double") -> Column:
    """Score of a feed-forward network with ReLU between its layers; the last layer has one unit.

    Each layer is (weights, bias): one bias per unit, and the units' weights end to end.
    """
    out = vector.cast(f"array<{dtype}>")
    for depth, (weights, bias) in enumerate(layers, 1):
        # Bound to a name, so that the layer below is computed once and not for every unit.
        out = F.transform(F.array(out), _layer(weights, bias, dtype, relu=depth < len(layers)))[0]
    return out[0]


def _layer(weights: Sequence[float], bias: Sequence[float], dtype: str, relu: bool) -> Callable[[Column], Column]:
    """The outputs of one layer for an array of inputs."""
    arr = float_array if dtype == "float" else double_array
    width = len(weights) // len(bias)
    units = F.array(*(F.struct(arr(weights[j * width:(j + 1) * width]).alias("w"), F.lit(float(b)).cast(dtype).alias("b")) for j, b in enumerate(bias)))
    zero = F.lit(0.0).cast(dtype)

    def outputs(x: Column) -> Column:
        value = lambda u: dot(x, u["w"], zero) + u["b"]
        return F.transform(units, (lambda u: F.greatest(zero, value(u))) if relu else value)

    return outputs


def mlp_score(vector: Column, hidden_weights: Sequence[float], hidden_bias: Sequence[float],
              weights: Sequence[float], bias: float, dtype: str = "double") -> Column:
    """The score of a network with one hidden layer."""
    return network_score(vector, [(hidden_weights, hidden_bias), (weights, [bias])], dtype)
