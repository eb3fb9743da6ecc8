"""Python and NumPy reference implementations of the library's Spark operations."""

import hashlib
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

_ANY = r"[^\n\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]"
_RULES = [
    (r":-\)|:\)|:o\)|:\]|:3|:c\)|:>|=\]|8\)", " normalizedemonicon "),
    (rf"(https?://)?www\.\w+\.(de|com|co{_ANY}uk)", " normalizedurl "),
    (rf"\w+[.-]*\w+@{_ANY}*\.(com|de|uk)", " normalizedemailadress "),
    ("[$€£]", " normalizedcurrencysymbol "),
    ("&(lt|gt|amp|cent|pound|yen|euro|copy|reg);", ""),
    ("[0-9]+", " normalizednumber "),
    (r'[-.,:!?\n\t%#*|=()"></ ]+', " "),
    (r"\A[\x00-\x20]+|[\x00-\x20]+\Z", ""),
]


def clean(text: str, left_out: int | None = None) -> str:
    text = text.lower()
    for i, (pattern, replacement) in enumerate(_RULES):
        if i != left_out and ("@" not in pattern or "@" in text):
            text = re.sub(pattern, replacement, text, flags=re.ASCII)
    return text


def tokens(text: str | None) -> list[str]:
    return [] if text is None else clean(text).split(" ")


def draw(key, seed: int = 11) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def frequent_words(documents: list[list[str]], min_count: int = 136) -> list[str]:
    counts = Counter(word for document in documents for word in document)
    return sorted(word for word, count in counts.items() if count >= min_count)


def count_matrix(documents: list[list[str]], vocabulary: list[str]) -> np.ndarray:
    return np.array(
        [[counts[word] for word in vocabulary] for counts in map(Counter, documents)],
        float,
    )


def add_intercept_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def log_losses(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(targets == 1, -margins, margins))


def probabilities(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise_log_loss(
    design_matrix: np.ndarray, targets: np.ndarray, penalties: np.ndarray
):
    """Return the weights, minimum and inverse Hessian of summed log loss + sum(penalties * w^2) / 2."""

    def objective(weights):
        return (
            log_losses(design_matrix @ weights, targets).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probs = probabilities(design_matrix @ weights)
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.diag(
            penalties
        )
        inverse_hessian = np.linalg.pinv(hessian, hermitian=True)
        step = inverse_hessian @ (
            design_matrix.T @ (probs - targets) + penalties * weights
        )
        while objective(weights - step) > objective(weights) + 1e-9:
            step /= 2
        weights = weights - step
        if abs(step).max() < 1e-10:
            break
    return weights, objective(weights), inverse_hessian


def ridge(features: np.ndarray, targets: np.ndarray, penalty: float):
    """Minimise L2-penalised mean log loss; return the weights (intercept first) and the minimum."""
    penalties = np.array([0] + [penalty * len(targets)] * features.shape[1])
    weights, min_loss, _ = minimise_log_loss(
        add_intercept_column(features), targets, penalties
    )
    return weights, min_loss / len(targets)


def fit_unpenalised(features: np.ndarray, targets: np.ndarray):
    """Fit logistic regression without an intercept; return the weights and minimum mean loss."""
    weights, min_loss, _ = minimise_log_loss(
        features, targets, np.full(features.shape[1], 1e-8)
    )
    return weights, min_loss / len(targets)


@dataclass
class Dataset:
    keys: np.ndarray
    documents: list[list[str]]
    words: list[str]
    features: np.ndarray
    targets: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, rows: list[dict], key_col: str) -> "Dataset":
        documents = [tokens(row["sms_text"]) for row in rows]
        vocabulary = frequent_words(documents)
        return cls(
            np.array([row[key_col] for row in rows], object),
            documents,
            vocabulary,
            count_matrix(documents, vocabulary),
            np.array([int(row["label"] != "ham") for row in rows]),
            np.array([draw(row[key_col]) for row in rows]),
        )

    @property
    def training(self) -> np.ndarray:
        return self.draws / 2**32 < 0.6

    def part(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.features[mask], self.targets[mask]

    def mean_loss(self, weights: np.ndarray, mask: np.ndarray) -> float:
        """Return the mean log loss of the selected rows. ``weights[0]`` is the intercept."""
        return log_losses(
            add_intercept_column(self.features[mask]) @ weights, self.targets[mask]
        ).mean()
