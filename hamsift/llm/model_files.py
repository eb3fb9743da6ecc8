"""Save and load trained models as small JSON files, so later jobs can skip retraining."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from hamsift.errors import InputError
from hamsift.llm.decision_list import Condition, Rule
from hamsift.llm.lexicon import Lexicon
from hamsift.llm.tagger import Tagger
from hamsift.llm.toxicity import ToxicityModel
from hamsift.sources.files import Files

Model = Tagger | ToxicityModel | list[Rule]


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a tagger, a toxicity model or quality rules to a new file on any file system."""
    match model:
        case Tagger():
            content = {
                "tagger": {
                    name: array.tolist() for name, array in model._asdict().items()
                }
            }
        case ToxicityModel():
            content = {"toxicity": asdict(model)}
        case _:
            content = {
                "rules": [
                    [cond._asdict() for cond in rule.conditions] for rule in model
                ]
            }
    Files(spark).publish_text(path, json.dumps(content, default=np.generic.item))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. The round trip is lossless."""
    match json.loads(Files(spark).read_text(path)):
        case {"tagger": weights}:
            return Tagger(
                **{name: np.array(data, np.float32) for name, data in weights.items()}
            )
        case {"toxicity": {"lexicon": lexicon, "coefficients": coefficients}}:
            return ToxicityModel(Lexicon(**lexicon), tuple(coefficients))
        case {"rules": rules}:
            return [Rule(tuple(Condition(**cond) for cond in rule)) for rule in rules]
    raise InputError(f"{path} holds no saved model.")
