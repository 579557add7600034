"""Language identification with support for mixed-language texts.

A word's script determines its candidate languages, which are scored by character n-grams. Viterbi decoding over
these scores, with a penalty for each language switch, segments the text into monolingual spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, try_element_at

from tallyframe.functions.columns import nested_literal
from tallyframe.functions.randomness import uniform
from tallyframe.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    map_slices,
    sanitize_text,
    slice_by_bytes,
    configure_arrow_batch_size,
)
from tallyframe.llm.frames import with_struct_fields
from tallyframe.llm.ragged import to_list_array, row_indices, row_sums, to_struct_array
from tallyframe.llm.subwords import Spellings, in_unicode_categories
from tallyframe.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 250
HASH_BITS = 17
NGRAM_ORDERS = (1, 2, 3, 4)
# In log-likelihood units. About three clearly foreign words outweigh the penalty for switching language and back.
SWITCH_PENALTY = 15.0
# A language is a candidate for any script that accounts for at least this fraction of its training letters.
MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the cross-language mean in each language's n-gram frequencies.
SMOOTHING = 0.02
EXCLUDED_SCORE = -1e4

# Inclusive Unicode code point ranges of the common scripts. All other letters map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES)
N_FEATURES = (1 << HASH_BITS) + OTHER_SCRIPT + 1


class _WordFeatures:
    """The n-grams, letter count and dominant script of each distinct word.

    The dominant script is used because, in languages written without spaces, a word is a whole sentence that may
    start with a foreign name.
    """

    def __init__(self, vocabulary: pa.Array):
        spellings = Spellings.of(vocabulary, "LM")
        self.ngrams, self.bounds = spellings.ngrams(NGRAM_ORDERS, HASH_BITS)
        letters = np.flatnonzero(in_unicode_categories(spellings.points, "L"))
        letter_bounds = np.searchsorted(letters, spellings.bounds)
        scripts = _lookup_scripts(spellings.points[letters])
        self.n_letters = np.diff(letter_bounds)
        self.scripts = np.full(len(vocabulary), OTHER_SCRIPT)
        max_counts = 0
        for script in np.flatnonzero(np.bincount(scripts)):
            n_in_script = row_sums((scripts == script).astype(np.int32), letter_bounds)
            self.scripts[n_in_script > max_counts] = script
            max_counts = np.maximum(max_counts, n_in_script)


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    table = np.full(code_points.max(initial=0) + 1, OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script
    return table[code_points]


@dataclass(frozen=True)
class LanguageModel:
    """Each language's scripts and log-likelihood ratios per n-gram bucket, most frequent language first."""

    languages: tuple[str, ...]
    evidence: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Score each word, with one column per language and a final column for `UNDETERMINED`.

        `UNDETERMINED` is the only candidate for words in unknown scripts.
        """
        has_letters = features.n_letters > 0
        scores = np.full(
            (len(has_letters), len(self.languages) + 1), EXCLUDED_SCORE, np.float32
        )
        for language, is_candidate in enumerate(
            self.uses_script[:, features.scripts] & has_letters
        ):
            if is_candidate.any():
                total = row_sums(
                    self.evidence[language].take(features.ngrams), features.bounds
                )
                scores[is_candidate, language] = total[is_candidate] / len(NGRAM_ORDERS)
        scores[~self.uses_script.any(axis=0)[features.scripts], -1] = 0
        scores[~has_letters] = 0
        return scores

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = Words.of(texts)
        labels = pa.array([*self.languages, UNDETERMINED])
        features = _WordFeatures(words.vocabulary)
        scores = self.word_scores(features)[words.codes]
        n_letters = features.n_letters[words.codes]
        path = viterbi(scores, words.bounds, switch_penalty)
        rows = row_indices(words.lengths)

        letter_counts = np.bincount(
            rows * len(labels) + path, n_letters, len(texts) * len(labels)
        ).reshape(-1, len(labels))
        totals, letter_counts[:, -1] = letter_counts.sum(axis=1), 0
        predictions = np.where(
            totals > 0, letter_counts.argmax(axis=1), len(self.languages)
        )
        logits = row_sums(
            scores * (path == predictions[rows])[:, None], words.bounds
        ).astype(np.float64)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = (
            (letter_counts * odds)[np.arange(len(texts)), predictions]
            / np.maximum(totals, 1)
            / odds.sum(axis=1)
        )

        starts = np.flatnonzero(np.diff(rows * len(labels) + path, prepend=-1))
        text_offsets = words.bounds[rows[starts]]
        stops = np.append(starts, len(path))[1:]
        spans = to_struct_array(
            start=starts - text_offsets,
            stop=stops - text_offsets,
            lang=labels.take(path[starts]),
        )
        return to_struct_array(
            lang_pred=labels.take(predictions),
            score=confidence,
            spans=to_list_array(spans, rows[starts], len(texts)),
        )


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the highest-scoring path through its text, with a penalty per state change.

    Decoding is vectorized across texts. Words are laid out by position, longest text first, so each step is one slice.
    """
    lengths = np.diff(bounds)
    step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_starts = np.cumsum(step_sizes) - step_sizes
    rows = row_indices(lengths)
    ranks = np.argsort(np.argsort(-lengths))
    packed_indices = step_starts[np.arange(len(scores)) - bounds[rows]] + ranks[rows]
    steps = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), step_sizes[1:].tolist())
    )

    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, packed_indices] = scores.T
    for prev_start, start, n in steps:
        prev_scores = trellis[:, prev_start : prev_start + n]
        trellis[:, start : start + n] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )

    path = trellis.argmax(axis=0)
    keep_state = trellis >= trellis.max(axis=0) - switch_penalty
    columns = np.arange(len(scores))
    for prev_start, start, n in reversed(steps):
        next_states = path[start : start + n]
        current = slice(prev_start, prev_start + n)
        np.copyto(
            path[current], next_states, where=keep_state[next_states, columns[current]]
        )
    return path[packed_indices]


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 5_000, seed: int = 0
) -> LanguageModel:
    """Fit a character n-gram model on a sample of about `docs_per_language` full texts per `lang` value.

    Rows with a null `lang` are ignored, and duplicate rows are counted each time. Counting runs on the executors, and
    only the aggregated counts are collected. If there are no labeled rows, the model has no languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labeled = docs.filter(col("lang") != UNDETERMINED)
    doc_counts = (
        labeled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    sampling_plan = {
        lang: {"number": i, "share": docs_per_language / n}
        for i, (lang, n) in enumerate(doc_counts)
    }
    plan_entry = try_element_at(
        nested_literal(sampling_plan, "map<string,struct<number:int,share:double>>"),
        col("lang"),
    )
    sample = labeled.filter(uniform(seed, "languages", "doc_id") < plan_entry["share"])
    partial_counts = sample.select(
        plan_entry["number"].alias("language"), sanitize_text("text").alias("text")
    ).mapInArrow(_count_features, "cell bigint, n double")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(doc_counts), N_FEATURES))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()

    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1)
        for part in np.hsplit(counts, [1 << HASH_BITS])
    )
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(doc_counts), 1)
    ratios = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    log_ratios = np.log((1 - SMOOTHING) * ratios + SMOOTHING).astype(np.float32)
    return LanguageModel(
        tuple(sampling_plan), log_ratios, script_freqs >= MIN_SCRIPT_SHARE
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(N_FEATURES))
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            texts = batch["text"].filter(languages == language)
            for words in (Words.of(texts[rows]) for rows in slice_by_bytes(texts)):
                features = _WordFeatures(words.vocabulary)
                word_counts = np.bincount(words.codes)
                counts[language] += np.bincount(
                    features.ngrams,
                    np.repeat(word_counts, np.diff(features.bounds)),
                    N_FEATURES,
                )
                np.add.at(
                    counts[language],
                    (1 << HASH_BITS) + features.scripts,
                    word_counts * features.n_letters,
                )
    for language, n in counts.items():
        yield pa.record_batch(
            {"cell": language * N_FEATURES + np.flatnonzero(n), "n": n[n > 0]}
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add word-level language `spans` (start, stop, lang), the predicted language `lang_pred`, and its `score`.

    `lang_pred` is the language whose spans contain the most letters, with ties going to the more frequent language.
    The score is its fraction of all letters multiplied by its probability on those words. Only `text` is read.
    Null texts and texts without letters get `UNDETERMINED` with score 0. Texts in none of the model's scripts get
    the most frequent language with score 0.

    Long texts are not truncated, and duplicate rows get identical results. Existing columns are preserved unless
    they share a name with an output column. Empty input produces empty output.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)
    # Score memory scales with words times languages, so use smaller slices when there are more languages.
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)

    def label(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in slice_by_bytes(texts, slice_bytes))
        return pa.concat_arrays(
            [shared_model.get().label(chunk, switch_penalty) for chunk in chunks]
        )

    result_type = "lang_pred string, score double, spans array<struct<start:int,stop:int,lang:string>>"
    return with_struct_fields(
        docs, map_slices(label, result_type, sanitize_text("text"))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `identify_languages` score is at least `min_score`, unchanged.

    By default, one known language must cover at least half of a text. Texts without letters are always dropped. If
    the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(
        (col("score") >= min_score) & (col("lang_pred") != UNDETERMINED)
    ).select("row.*")
