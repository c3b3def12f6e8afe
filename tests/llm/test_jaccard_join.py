import itertools
import random

import pytest

from panelwright.llm import jaccard_join
from panelwright.llm.components import connected_components
from panelwright.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from tests.compare import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)


def shingles(text, n=5):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1)) if tokens
    )


def all_links(corpus, n=5, percent=75):
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in corpus]
    return [
        (min(a, b), max(a, b), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(corpus, n=5, percent=75):
    roots = find_component_roots(
        [doc_id for doc_id, _ in corpus], all_links(corpus, n, percent)
    )
    return sorted(
        (doc_id, len(shingles(text, n)), roots[doc_id]) for doc_id, text in corpus
    )


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(tokens)), n_edits):
        edited[i] = f"edit{rng.randrange(10**6)}"
    return edited


def make_adversarial_corpus():
    """Build a corpus with a large loose cluster, a chain, boilerplate, duplicates and edge cases."""
    rng = random.Random(2)
    base = words(rng, 150)
    boilerplate = generate_text(rng, 60)
    long_text = words(rng, 20_000)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 6))) for _ in range(120)
    ]
    chain = words(rng, 400)
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 13)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(2, 25))}" for _ in range(60)
    ]
    texts += [
        " ".join(apply_random_edits(rng, long_text, n_edits))
        for n_edits in (0, 300, 900)
    ]
    texts += [
        *texts[::9],
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(40)),
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.usefixtures("tiny_batches", "nothing_is_small")
def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 8)
    corpus = make_adversarial_corpus()
    corpus += corpus[:3]
    docs = with_colliding_columns(documents(spark, [*corpus, (None, "no id")]))
    assert rows(find_near_duplicate_groups(docs)) == brute_force_clusters(corpus)


def test_dense_overlaps_with_custom_settings_match_brute_force(spark):
    rng = random.Random(3)
    corpus = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(1, 9)))) for n in range(250)
    ]
    result = find_near_duplicate_groups(
        documents(spark, corpus), shingle_words=2, percent=60, orders=2
    )
    assert rows(result) == brute_force_clusters(corpus, 2, 60)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 8)
    corpus = make_adversarial_corpus()
    representatives = {
        shingles(text): doc_id for doc_id, text in sorted(corpus, reverse=True)
    }
    pairs, members = find_similar_pairs(documents(spark, corpus))
    assert rows(pairs) == sorted(
        all_links([row for row in corpus if row[0] in representatives.values()])
    )
    assert rows(members, "doc_id", "representative_id") == sorted(
        (doc_id, representatives[shingles(text)] if shingles(text) else doc_id)
        for doc_id, text in corpus
    )


def test_threshold_is_inclusive_and_blank_texts_never_match(spark):
    texts = [
        "a b c d e f g",
        "A B C D E F G H",
        "p q r s t u",
        "p q r s t u v",
        "",
        "",
        None,
    ]
    assert rows(find_near_duplicate_groups(documents(spark, enumerate(texts)))) == [
        (0, 3, 0),
        (1, 4, 0),
        (2, 2, 2),
        (3, 3, 3),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    roots = find_component_roots(itertools.chain(*edges), edges)
    result = connected_components(make_df(spark, "a long, b long", edges))
    assert rows(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
