"""Statistical tests that distinguish random strings, such as keys, from words and identifiers.

Each string is assigned the narrowest encoding that covers its characters. The test statistic measures its deviation
from uniform sampling over that alphabet. The null hypothesis is that the string is *not* random, so the p-value is the
fraction of null samples (ordinary strings of that encoding and length, simulated with a fixed seed) that deviate no more.

A Monte Carlo p-value can't fall below one over the sample size, and finding a key among many ordinary strings needs a
far smaller one. Strings in the tail therefore also get a likelihood ratio of ordinary to random. By Markov's inequality
it bounds the fraction of ordinary strings with a ratio that low, and it shrinks with each additional character of a key.
The ratio is used as the p-value whenever it is below the simulation's resolution.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Alphabets, narrowest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}
# Minimum length of each band. Short strings look random more often, so bands are tested separately.
LENGTH_BANDS = (20, 24, 32, 40, 64, 128)
NUM_NULL_SAMPLES = 4095
# Maximum empirical p-value for using the likelihood ratio, which alone would flag any unusual string, like 'zqzq'.
TAIL_FRACTION = 0.01
# Ratios are rounded up to this many steps per halving to limit the number of distinct p-values.
STEPS_PER_HALVING = 4

# Occurrences per thousand of a to z in English prose, and of 0 to 9 in written numbers.
LETTER_FREQUENCIES = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)
DIGIT_FREQUENCIES = (240, 200, 150, 80, 65, 70, 50, 45, 50, 50)
VOWELS = "aeiou"
RARE_LETTERS = "".join(
    letter for letter, rate in zip(ascii_lowercase, LETTER_FREQUENCIES) if rate <= 10
)
# Identifier composition: capitals and digits per lowercase letter, and each punctuation mark per thousand of them.
CAPITALS_PER_LETTER = 0.17
DIGITS_PER_LETTER = 0.08
SIGN_RATE = 10
# Probability that an identifier's next character is drawn from the same character class rather than independently.
CLASS_REPEAT_PROBABILITY = 0.4


class RandomnessResult(NamedTuple):
    """A string's p-value and its test family (encoding and length band)."""

    encoding: str
    band: int
    p_value: float


def infer_encoding(candidate: str) -> str:
    return next(
        name for name, alphabet in ENCODINGS.items() if not candidate.strip(alphabet)
    )


def _classify_symbols(alphabet: str, *letter_groups: str) -> np.ndarray:
    """Return a class ID per symbol: digit, uppercase, lowercase or punctuation, subdivided by `letter_groups`."""
    features = [
        (
            symbol.isdigit(),
            symbol.isupper(),
            symbol.islower(),
            *(symbol.lower() in group for group in letter_groups),
        )
        for symbol in alphabet
    ]
    return np.unique(features, axis=0, return_inverse=True)[1]


def chi_squared(codes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return Pearson's chi-squared statistic for each row of codes against the expected probabilities."""
    n_rows, length = codes.shape
    bin_indices = (codes + len(probs) * np.arange(n_rows)[:, None]).ravel()
    counts = np.bincount(bin_indices, minlength=n_rows * len(probs)).reshape(n_rows, -1)
    return ((counts - length * probs) ** 2 / (length * probs)).sum(axis=1)


def runs_z_score(codes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return the z-score of the number of runs of equal codes in each row."""
    n_pairs = codes.shape[1] - 1
    p_pair = (probs**2).sum()
    p_triple = (probs**3).sum()
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair**2
    )
    return (
        (codes[:, 1:] != codes[:, :-1]).sum(axis=1) - n_pairs * (1 - p_pair)
    ) / np.sqrt(variance)


def serial_correlation_z_score(codes: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return the z-score of each row's lag-1 autocorrelation."""
    centred = codes - (n_symbols - 1) / 2
    return (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / (
        (n_symbols**2 - 1) / 12 * np.sqrt(codes.shape[1] - 1)
    )


def combined_test_statistic(codes: np.ndarray, alphabet: str) -> np.ndarray:
    """Sum the squared test scores for each row of alphabet indices. Random rows score about ten."""
    n_symbols = len(alphabet)
    uniformity_z = (
        chi_squared(codes, np.full(n_symbols, 1 / n_symbols)) - (n_symbols - 1)
    ) / np.sqrt(2 * (n_symbols - 1))
    # Counts are sparse for short strings over a large alphabet, so also test uniformity by character class.
    fine_classes = _classify_symbols(alphabet, VOWELS, RARE_LETTERS)
    char_classes = _classify_symbols(alphabet)
    pooled_chi2 = chi_squared(
        fine_classes[codes], np.bincount(fine_classes) / n_symbols
    )
    run_classes = (
        char_classes if char_classes.any() else 2 * np.arange(n_symbols) // n_symbols
    )
    runs_z = runs_z_score(run_classes[codes], np.bincount(run_classes) / n_symbols)
    return (
        np.maximum(uniformity_z, 0) ** 2
        + pooled_chi2
        + runs_z**2
        + serial_correlation_z_score(codes, n_symbols) ** 2
    )


def _null_symbol_weights(alphabet: str) -> np.ndarray:
    """Return the relative frequency of each symbol in words and identifiers."""
    uppercase_weight = CAPITALS_PER_LETTER if "a" in alphabet else 1
    rates = dict.fromkeys("+/-_", SIGN_RATE) | dict(
        zip(ascii_lowercase, LETTER_FREQUENCIES)
    )
    rates |= {
        symbol: rate * uppercase_weight
        for symbol, rate in zip(ascii_uppercase, LETTER_FREQUENCIES)
    }
    rates |= {
        symbol: rate * DIGITS_PER_LETTER
        for symbol, rate in zip(digits, DIGIT_FREQUENCIES)
    }
    return np.array([rates[symbol] for symbol in alphabet], float)


def _sample_null_strings(alphabet: str, length: int) -> np.ndarray:
    """Sample rows of alphabet indices with the symbol frequencies and class runs of words and identifiers."""
    weights = _null_symbol_weights(alphabet)
    char_classes = _classify_symbols(alphabet)
    rng = np.random.default_rng(length)
    shape = (NUM_NULL_SAMPLES, length)
    codes = rng.choice(len(alphabet), shape, p=weights / weights.sum())
    run_starts = np.maximum.accumulate(
        np.where(rng.random(shape) < CLASS_REPEAT_PROBABILITY, 0, np.arange(length)),
        axis=1,
    )
    target_classes = np.take_along_axis(char_classes[codes], run_starts, axis=1)
    for class_id in np.unique(char_classes):
        class_weights = weights * (char_classes == class_id)
        codes[target_classes == class_id] = rng.choice(
            len(alphabet),
            (target_classes == class_id).sum(),
            p=class_weights / class_weights.sum(),
        )
    return codes


def likelihood_ratio(codes: np.ndarray, alphabet: str) -> np.ndarray:
    """Return each row's likelihood ratio of the null model to uniform sampling, rounded up and capped at 1."""
    weights = _null_symbol_weights(alphabet)
    char_classes = _classify_symbols(alphabet)
    marginal_probs = weights / weights.sum()
    within_class_probs = weights / np.bincount(char_classes, weights)[char_classes]
    transition_probs = (
        1 - CLASS_REPEAT_PROBABILITY
    ) * marginal_probs + CLASS_REPEAT_PROBABILITY * within_class_probs * (
        char_classes[:, None] == char_classes
    )
    initial_llr = np.log2(marginal_probs * len(alphabet))
    transition_llr = np.log2(transition_probs * len(alphabet))
    log_ratios = initial_llr[codes[:, 0]] + transition_llr[
        codes[:, :-1], codes[:, 1:]
    ].sum(axis=1)
    return np.exp2(
        np.ceil(np.minimum(log_ratios, 0) * STEPS_PER_HALVING) / STEPS_PER_HALVING
    )


class RandomnessTestSuite:
    """Computes p-values, caching the simulated null distribution for each encoding and length band."""

    def __init__(self):
        self._ordinary: dict[tuple[str, int], np.ndarray] = {}

    def judge(self, candidates: Iterable[str]) -> dict[str, RandomnessResult]:
        """Test each distinct candidate. Candidates must meet the first band's minimum length and fit an encoding."""
        groups = defaultdict(list)
        for candidate in set(candidates):
            groups[infer_encoding(candidate), len(candidate)].append(candidate)
        results = {}
        for (encoding, length), strings in groups.items():
            alphabet = ENCODINGS[encoding]
            band = LENGTH_BANDS[bisect_right(LENGTH_BANDS, length) - 1]
            symbol_to_index = bytes.maketrans(
                alphabet.encode(), bytes(range(len(alphabet)))
            )
            codes = np.frombuffer(
                "".join(strings).encode().translate(symbol_to_index), np.uint8
            ).reshape(-1, length)
            ranks = np.searchsorted(
                self._departures(encoding, band),
                combined_test_statistic(codes, alphabet),
                side="right",
            )
            empirical_p_values = (ranks + 1) / (NUM_NULL_SAMPLES + 1)
            ratios = likelihood_ratio(codes, alphabet)
            use_ratio = (empirical_p_values <= TAIL_FRACTION) & (
                ratios < 1 / (NUM_NULL_SAMPLES + 1)
            )
            for string, p_value in zip(
                strings, np.where(use_ratio, ratios, empirical_p_values).tolist()
            ):
                results[string] = RandomnessResult(encoding, band, p_value)
        return results

    def _departures(self, encoding: str, band: int) -> np.ndarray:
        if (encoding, band) not in self._ordinary:
            alphabet = ENCODINGS[encoding]
            self._ordinary[encoding, band] = np.sort(
                combined_test_statistic(_sample_null_strings(alphabet, band), alphabet)
            )
        return self._ordinary[encoding, band]
