"""Test that scoring reads a stored model's nodes from Arrow buffers without copying them."""

import numpy as np
import pyarrow as pa

from saletide.learning.spec import extract_stored_model
from saletide.learning.trees import Predictor


def test_stored_model_predicts_from_zero_copy_arrow_buffers():
    stump = {
        "base": 10.0,
        "depth": 1,
        "roots": [0],
        "left": [1, -1, -1],
        "feature": [0, 0, 0],
    }
    stored_models = pa.array(
        [stump | {"value": [0.5, -1.0, 1.0]}, stump | {"value": [2.5, -3.0, 4.0]}]
    )
    model = extract_stored_model(stored_models[1])
    assert np.shares_memory(
        model["value"], stored_models.field("value").values.to_numpy()
    )
    assert Predictor(model)(np.array([[1, 3]], np.float32)).tolist() == [7.0, 14.0]
