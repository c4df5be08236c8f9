"""Toxicity lexicons: a short built-in word list and a lexicon learned from labelled examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    sqrt,
)

from swipewatch.llm.text import (
    TextParts,
    raw_bytes,
    list_array_to_matrix,
    make_text_udf,
)

# Common insults in English, German, French and Spanish, for corpora with few labels.
INSULTS = """
    asshole bastard bitch dumb fool idiot idiots imbecile jerk loser moron scum stupid
    arschloch blöd depp dumm dummkopf trottel
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú usted ustedes vosotros
""".split()

STEM_LETTERS = 5

# Surrounding punctuation, filler characters used to obfuscate words, and leetspeak substitutions.
_STRIP_CHARS = "!\"#$%&'()*+,-./:;<=>?[]^_`{|}~¡¿«»‘’“”„…–—"
_FILLERS = np.frombuffer(b"._*", np.uint8)
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)


@dataclass(frozen=True)
class NormalizedWords:
    """Lowercased, deobfuscated words, their stems, and a mask of which were obfuscated."""

    plain: pa.Array
    stems: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> NormalizedWords:
        """Normalize leetspeak (``1d10t``), fillers (``i.d.i.o.t``) and elongation (``idiooot``)."""
        trimmed = pc.utf8_lower(pc.utf8_trim(words, _STRIP_CHARS)).cast(pa.string())
        data, bounds = raw_bytes(trimmed)
        data = _LEETSPEAK_TABLE.take(data)
        is_repeat = np.zeros(len(data) + 1, bool)
        is_repeat[1:-1] = (data[1:] == data[:-1]) & (data[1:] < 128)
        is_repeat[bounds] = False
        is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
        drop_mask = is_elongated[:-1] | np.isin(data, _FILLERS)
        offsets = (bounds - np.flatnonzero(drop_mask).searchsorted(bounds)).astype(
            np.int32
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(data[~drop_mask])
        normalized = pa.StringArray.from_buffers(len(trimmed), *buffers)
        # Normalized words never contain "*", so the suffix distinguishes stems from words.
        prefixes = pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        return cls(normalized, stems, np.asarray(pc.not_equal(normalized, trimmed)))


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, scored from 0 to 1 by how strongly they indicate toxicity.

    ``strengths`` has one row per term plus a final row of zeros. Column ``k`` is fitted with fold
    ``k`` held out, and the last column on all examples. Training examples use their out-of-fold
    column, which prevents target leakage into the tree model.
    """

    terms: pa.Array
    strengths: np.ndarray

    def rows(self, terms: pa.Array) -> np.ndarray:
        """Return each term's row index in ``strengths``; unknown terms map to the last row."""
        return (
            pc.index_in(terms, value_set=self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )


def fit_lexicon(
    examples: DataFrame,
    num_folds: int,
    base_rate: float,
    min_strength: float,
    max_terms: int,
) -> Lexicon:
    """Score terms by their document frequency in toxic and clean ``examples`` (text, label, fold).

    Keeps the top ``max_terms`` terms with a strength of at least ``min_strength``.
    """
    terms = make_text_udf(_distinct_terms, "array<string>")
    train_filters = [col("fold") != fold for fold in range(num_folds + 1)]
    strengths = [
        _term_strength(
            count_if(is_train & (col("label") == 1)), count_if(is_train), base_rate
        )
        for is_train in train_filters
    ]
    table = (
        examples.select(explode_outer(terms("text")).alias("term"), "label", "fold")
        .groupBy("term")
        .agg(array(*strengths).alias("strengths"))
        .filter(col("term").isNotNull() & (array_max("strengths") >= min_strength))
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    matrix = list_array_to_matrix(table["strengths"], len(train_filters)).astype(
        np.float32
    )
    terms = table["term"].cast(pa.string()).combine_chunks()
    return Lexicon(terms, np.pad(matrix, ((0, 1), (0, 0))))


def _term_strength(toxic_count: Column, doc_count: Column, base_rate: float) -> Column:
    """Rescale a term's toxicity rate from [``base_rate``, 1] to [0, 1], clipping at 0.

    The rate is estimated as the Wilson score lower bound at two standard errors.
    """
    variance = toxic_count * (doc_count - toxic_count) / greatest(doc_count, lit(1))
    lower_bound = (toxic_count + 2 - 2 * sqrt(variance + 1)) / (doc_count + 4)
    return greatest((lower_bound - base_rate) / (1 - base_rate), lit(0.0))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct normalized words and stems of each text."""
    words = TextParts.words(texts)
    normalized = NormalizedWords.of(words.distinct)
    terms = pa.concat_arrays([normalized.plain, normalized.stems]).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(2, -1)[:, words.codes]
    pairs = np.sort(words.owners << 32 | codes, axis=None)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = pairs.searchsorted(np.arange(len(texts) + 1) << 32).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, terms.dictionary.take(pairs & 0xFFFFFFFF))
