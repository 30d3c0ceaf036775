"""Check DOM scoring against a recursive reference, on synthetic pages with no tag or name hints.

A container is represented as a list, and a paragraph as a (text, link text) tuple.
"""

import random

from cohortlake.llm.articles import extract_main_text
from tests.llm.corpus import random_words

LEVEL_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)


def _random_paragraph(rng):
    words = random_words(rng.randint(1, 60), rng.getrandbits(32))
    text = " ".join(word + "," * (rng.random() < 0.2) for word in words)
    return text, "k" * rng.choice([0, 0, rng.randint(1, len(text))])


def _random_container(rng, depth=0):
    nesting_flags = (depth < 7 and rng.random() < 0.4 for _ in range(rng.randint(1, 4)))
    return [
        _random_container(rng, depth + 1) if is_nested else _random_paragraph(rng)
        for is_nested in nesting_flags
    ]


def _render_html(node):
    if isinstance(node, list):
        return f"<div>{''.join(map(_render_html, node))}</div>"
    return f'<p>{node[0]}<a href="/">{node[1]}</a></p>'


def _collect_paragraphs(node, level=-1):
    if isinstance(node, list):
        return [
            paragraph
            for child in node
            for paragraph in _collect_paragraphs(child, level + 1)
        ]
    return [("".join(node), node[1], level)]


def _walk_containers(node, *ancestors):
    yield node, *ancestors
    for child in node:
        if isinstance(child, list):
            yield from _walk_containers(child, node, *ancestors)


def _content_score(node):
    return sum(
        (min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(","))
        * LEVEL_WEIGHTS[level]
        for text, _, level in _collect_paragraphs(node)
        if level < len(LEVEL_WEIGHTS)
    )


def _link_density(node):
    texts, links, _ = zip(*_collect_paragraphs(node))
    return len("".join(links)) / len("".join(texts))


def _score(node):
    return _content_score(node) * (1 - _link_density(node))


def _expected_article(body):
    best, *ancestors = max(_walk_containers(body), key=lambda path: _score(path[0]))
    while ancestors and len(ancestors[0]) == 1:
        best, *ancestors = ancestors
    threshold = max(10, _content_score(best) / 5)
    selected_nodes = [
        node
        for node in (ancestors[0] if ancestors else [best])
        if node is best
        or (
            _score(node) >= threshold
            if isinstance(node, list)
            else _link_density(node) < 0.25
        )
    ]
    return [text for text, *_ in _collect_paragraphs(selected_nodes)]


def test_container_and_sibling_selection_matches_recursive_reference():
    bodies = [_random_container(random.Random(seed)) for seed in range(400)]
    for body in bodies:
        assert extract_main_text("".join(map(_render_html, body))).split(
            "\n"
        ) == _expected_article(body)
    assert (
        sum(
            len(_expected_article(body)) < len(_collect_paragraphs(body))
            for body in bodies
        )
        > 100
    )
