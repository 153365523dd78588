"""Brute-force reference implementations of the text operators. Corpus inputs map IDs to non-null texts."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def count_shingles(text, width=5):
    words = WORD_PATTERN.findall(text.lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def near_duplicate_classes(texts, threshold=0.8):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if b not in clusters[a] and weighted_jaccard(bags[a], bags[b]) >= threshold:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def duplicate_lines(texts, max_edits=2, min_chars=20):
    seen, duplicates = set(), []
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate(text.split("\n")):
            if not WORD_PATTERN.search(line):
                continue
            eligible = (
                other for other in seen if min(len(other), len(line)) >= min_chars
            )
            candidates = (
                other for other in eligible if abs(len(other) - len(line)) <= max_edits
            )
            if line in seen or any(
                edit_distance(line, other) <= max_edits for other in candidates
            ):
                duplicates.append((doc_id, line_no, line in seen))
            seen.add(line)
    return duplicates


def benchmark_overlaps(texts, items, window=13, substitutions=2, min_words=8):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    overlaps = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        for item_id, item in (
            (item_id, tokenize(text)) for item_id, text in items.items()
        ):
            min_matches = max(min(window - substitutions, len(item)), min_words)
            for start in range(-len(item), len(words)):
                match_positions = [
                    i
                    for i, word in enumerate(item, start)
                    if 0 <= i < len(words) and words[i] == word
                ]
                windows = (
                    [i for i in match_positions if first <= i < first + window]
                    for first in match_positions
                )
                if matched := [
                    i
                    for positions in windows
                    if len(positions) >= min_matches
                    for i in positions
                ]:
                    overlaps.append(
                        (doc_id, item_id, start, min(matched), max(matched))
                    )
    return sorted(overlaps)


def find_known_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_passages(texts, size=400):
    """Return the removed byte spans and the remaining bytes for each document."""
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(data[i : i + size])
        for data in contents.values()
        for i in range(len(data) - size + 1)
    )
    result = {}
    for doc_id, data in contents.items():
        mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if counts[hash(data[i : i + size])] > 1:
                mask[i : i + size] = b"\1" * size
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, masked in zip(data, mask) if not masked
        )
    return result


def find_maximal_repeats(strings, min_length):
    """Map each maximal repeat to its occurrences, given as (string index, offset) pairs."""
    substring_positions = defaultdict(list)
    for index, data in enumerate(strings):
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= min_length:
                substring_positions[data[start:end]].append((index, start))

    def is_diverse(neighbours):
        return b"" in neighbours or len(neighbours) > 1

    return {
        repeat: positions
        for repeat, positions in substring_positions.items()
        if len(positions) > 1
        and is_diverse({strings[index][:start][-1:] for index, start in positions})
        and is_diverse(
            {strings[index][start + len(repeat) :][:1] for index, start in positions}
        )
    }


def text_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


class KneserNey:
    """Recursive reference Kneser-Ney model. Tab and newline are the BOS and EOS markers, as neither can be a word."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        raw = Counter(
            gram[start:]
            for text in texts
            for gram in self.grams(text)
            for start in range(order)
        )
        continuations = Counter(gram[1:] for gram in raw)
        counts = {
            gram: (
                raw[gram]
                if len(gram) == order or gram[0] == "\t"
                else continuations[gram]
            )
            for gram in raw
        }
        for gram, count in counts.items():
            self.followers[gram[:-1]][gram[-1]] = count
        for length in range(1, order + 1):
            n = Counter(count for gram, count in counts.items() if len(gram) == length)
            self.discounts[length] = [0, 0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )

    def grams(self, text):
        words = ["\t"] * (self.order - 1) + WORD_PATTERN.findall(text) + ["\n"]
        return [
            tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.followers[()]) + 1)
        followers = self.followers.get(gram[:-1])
        discounts = self.discounts[len(gram)]
        if not followers:
            return self.probability(gram[1:])
        count, backoff_mass = followers.get(gram[-1], 0), sum(
            discounts[min(count, 3)] for count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.probability(gram[1:])
        ) / sum(followers.values())

    def log_perplexity(self, text):
        grams = self.grams(text)
        return -sum(math.log(self.probability(gram)) for gram in grams) / len(grams)
