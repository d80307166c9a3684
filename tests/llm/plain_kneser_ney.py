"""Pure-Python reference implementation of the two per-class Kneser-Ney models."""

import math
import string
from collections import Counter
from itertools import pairwise

from tastemesh.llm.kneser_ney import (
    DISCOUNT,
    REPEAT_EXPONENT,
    MIN_INFORMATIVE_EVIDENCE,
    MIN_INFORMATIVE_RATIO,
)
from tests.llm import corpus

END_TOKEN = " "


def tokenize(text: str) -> list[str]:
    words = (
        word.strip(string.punctuation + "¡…").lower() for word in corpus.split(text)
    )
    return [
        part
        for word in words
        for part in (word[:4], f" {word[4:]}")
        if part != END_TOKEN
    ] + [END_TOKEN]


class ReferenceModels:
    def __init__(self, examples: list[tuple[int, str]]):
        self.sizes = [sum(label == k for label, _ in examples) for k in (0, 1)]
        trigrams, doc_freqs = set(), Counter()
        for label, text in examples:
            padded = [END_TOKEN, END_TOKEN, *tokenize(text)]
            trigrams.update(
                (label, *trigram) for trigram in zip(padded, padded[1:], padded[2:])
            )
            doc_freqs.update(
                (label, ngram) for ngram in {*pairwise(padded[1:]), *padded[2:]}
            )
        self.pairs = Counter(
            (label, (context, token)) for label, _, context, token in trigrams
        )
        self.singles = Counter((label, token) for label, (_, token) in self.pairs)
        self.vocabulary = {token for _, token in self.singles}
        self.pair_trust = {
            pair: self._trust(self.pairs, doc_freqs, pair) for _, pair in self.pairs
        }
        self.kept = Counter()
        for (label, token), count in self.singles.items():
            self.kept[label, token] = (count - DISCOUNT) * self._trust(
                self.singles, doc_freqs, token
            )

    def _trust(self, counts: Counter, doc_freqs: Counter, ngram) -> float:
        capped_counts = [min(counts[k, ngram], doc_freqs[k, ngram]) for k in (0, 1)]
        damped_counts = [
            capped_counts[k] ** (1 - REPEAT_EXPONENT)
            * counts[k, ngram] ** REPEAT_EXPONENT
            for k in (0, 1)
        ]
        rates = [damped_counts[k] / self.sizes[k] for k in (0, 1)]
        doc_rates = [doc_freqs[k, ngram] / self.sizes[k] for k in (0, 1)]
        pooled_rate = sum(damped_counts) / sum(self.sizes)
        top_label = int(rates[1] > rates[0])
        g_stat = 2 * sum(
            n * math.log(rate / pooled_rate)
            for n, rate in zip(damped_counts, rates)
            if n
        )
        confidence = 1 / (
            1
            + math.exp(
                (MIN_INFORMATIVE_EVIDENCE * math.log(sum(self.sizes)) - g_stat) / 2
            )
        )
        meets_rate_ratio = (
            rates[top_label] >= MIN_INFORMATIVE_RATIO * rates[1 - top_label]
        )
        meets_doc_ratio = (
            doc_rates[top_label]
            >= math.sqrt(MIN_INFORMATIVE_RATIO) * doc_rates[1 - top_label]
        )
        return (
            confidence
            if sum(capped_counts) > 1
            and meets_rate_ratio
            and meets_doc_ratio
            and confidence >= 1e-3
            else 0.0
        )

    def unigram(self, label: int, token: str) -> float:
        def sum_backoff_mass(keys) -> float:
            return sum(self.singles[key] - self.kept[key] for key in keys)

        class_keys = [key for key in self.singles if key[0] == label]
        pooled_prob = (sum_backoff_mass([(0, token), (1, token)]) or 1) / (
            sum_backoff_mass(self.singles) + 1
        )
        return (
            self.kept[label, token] + sum_backoff_mass(class_keys) * pooled_prob
        ) / sum(map(self.singles.get, class_keys))

    def bigram(self, label: int, context: str, token: str) -> float:
        counts = {
            p: n for (k, p), n in self.pairs.items() if k == label and p[0] == context
        }
        total = sum(counts.values())
        discounted_probs = {
            p[1]: (n - DISCOUNT) * self.pair_trust[p] / total for p, n in counts.items()
        }
        return discounted_probs.get(token, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.unigram(label, token)

    def mean_log_likelihood(self, label: int, text: str) -> float:
        log_probs = [
            math.log(self.bigram(label, *pair))
            for pair in pairwise([END_TOKEN, *tokenize(text)])
        ]
        return sum(log_probs) / len(log_probs)
