"""Tests for saving and loading models. The insult in the lexicon is synthetic test data."""

import numpy as np
import pytest

from hamsift.errors import InputError
from hamsift.llm.decision_list import learn_rules
from hamsift.llm.lexicon import Lexicon
from hamsift.llm.model_files import load_model, save_model
from hamsift.llm.tagger import initialize_tagger
from hamsift.llm.toxicity import ToxicityModel
from tests.helpers import write_text_file


def test_all_model_types_round_trip(spark, folder):
    lengths = np.random.default_rng(1).random(300)
    models = {
        "tagger": initialize_tagger(11, seed=1),
        "toxicity": ToxicityModel(Lexicon({"imbécile": [0.9, 1 / 3]}, ["mobile"])),
        "rules": learn_rules({"length": lengths}, lengths < 0.3),
    }
    assert models["rules"]

    for name, model in models.items():
        save_model(spark, model, f"{folder}/models/{name}.json")
        np.testing.assert_equal(
            load_model(spark, f"{folder}/models/{name}.json"), model
        )


def test_non_model_file_is_not_loaded_or_overwritten(spark, folder):
    path = write_text_file(folder, "{}")
    with pytest.raises(InputError):
        load_model(spark, path)
    with pytest.raises(FileExistsError):
        save_model(spark, [], path)
