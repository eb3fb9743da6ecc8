"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """The input cannot be processed as given; the message says what to change."""


class EmptyVocabularyError(InputError):
    """The vocabulary is empty, so feature vectors cannot be built."""


class MalformedLineError(InputError):
    """A line failed strict parsing as a label-text pair or as a keyed document."""


class MissingClassError(InputError):
    """The training set is missing ham, spam or both."""


class TooLargeError(InputError):
    """Data that must fit in a single process, such as a coefficient vector, is too large."""
