"""Model jobs: one failing input must not take its batch along."""

import pytest

from clipyard.operators.models import ModelSpec, apply_model


def picky_model():
    def run(inputs):
        if any(text == "bad" for text in inputs):
            raise ValueError("cannot encode")
        return [[float(len(text)), 1.0] for text in inputs]

    return run


@pytest.mark.parametrize("batch_size", [1, 5, 32])
def test_only_the_failing_input_is_rejected(spark, batch_size):
    texts = spark.createDataFrame([(i, "bad" if i == 7 else "x" * i) for i in range(20)], "id int, text string")
    got = apply_model(texts.coalesce(1), "text", ModelSpec("picky", picky_model, 2), batch_size=batch_size).collect()
    assert {r.id: r.error for r in got if r.error} == {7: "model_error: ValueError"}
    assert all(r.vector == [float(r.id), 1.0] for r in got if r.id != 7)
