"""FP-growth over a single conditional pattern base, mining minimal rules for the "bad" label.

Enumerating all frequent itemsets, as MLlib does, is exponential in the number of tokens that URLs
share. This search prunes only branches that provably contain no minimal rule, so it needs no limit
on the number of tokens per example or per rule.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Path(NamedTuple):
    """A set of `tokens` shared by `n` examples, `n_bad` of which are labelled bad."""

    tokens: frozenset[str]
    n: int
    n_bad: int


def _project_paths(paths: Iterable[Path], tokens: set[str]) -> list[Path]:
    """Project `paths` onto `tokens`, summing the counts of paths that become identical."""
    counts, bad_counts = Counter(), Counter()
    for path in paths:
        itemset = path.tokens & tokens
        counts[itemset] += path.n
        bad_counts[itemset] += path.n_bad
    return [Path(itemset, counts[itemset], bad_counts[itemset]) for itemset in counts]


def _may_contain_rule(
    paths: list[Path], min_support: int, min_confidence: float
) -> bool:
    """Return whether any rule over `paths` could meet the support and confidence thresholds.

    Rules cover whole paths, so taking `min_support` bad examples from the paths with the highest
    fraction of bad examples gives an upper bound on confidence.
    """
    n_covered, remaining = 0.0, min_support
    for path in sorted((x for x in paths if x.n_bad), key=lambda x: x.n / x.n_bad):
        n_taken = min(path.n_bad, remaining)
        n_covered = n_covered + n_taken * path.n / path.n_bad
        remaining = remaining - n_taken
        if not remaining:
            # Allow for floating-point error so rules exactly at the threshold are not pruned.
            return min_support / n_covered >= min_confidence - 1e-9
    return False


def find_rule_extensions(
    paths: list[Path], min_support: int, min_confidence: float
) -> Iterator[tuple[str, ...]]:
    """Yield token combinations that extend a prefix itemset, which is not yet a rule, into a rule.

    `paths` holds the examples matching the prefix. A rule needs at least `min_support` bad examples
    and a confidence of at least `min_confidence`. Every minimal rule is yielded once, but the output
    may also include supersets of rules from other branches.
    """
    if not _may_contain_rule(paths, min_support, min_confidence):
        return
    inverted_index = defaultdict(list)
    token_groups = defaultdict(list)
    for i, path in enumerate(paths):
        for token in path.tokens:
            inverted_index[token].append(i)
    # Tokens that always co-occur are interchangeable, so search them as a single item.
    for token, path_indices in inverted_index.items():
        token_groups[tuple(path_indices)].append(token)

    n_good = sum(path.n - path.n_bad for path in paths)
    candidates = []
    for path_indices, tokens in token_groups.items():
        covered_paths = [paths[i] for i in path_indices]
        n = sum(path.n for path in covered_paths)
        n_bad = sum(path.n_bad for path in covered_paths)
        # An item that excludes no good examples is redundant: dropping it never lowers confidence.
        if n_bad < min_support or n - n_bad == n_good:
            continue
        if n_bad / n >= min_confidence:
            yield from ((token,) for token in tokens)
        else:
            candidates.append((n, sorted(tokens), covered_paths))

    more_frequent_tokens = set()
    for _, tokens, covered_paths in sorted(candidates, reverse=True):
        for suffix in find_rule_extensions(
            _project_paths(covered_paths, more_frequent_tokens),
            min_support,
            min_confidence,
        ):
            yield from ((token, *suffix) for token in tokens)
        more_frequent_tokens.update(tokens)
