"""Brute-force reference implementations of the corpus operators, and synthetic text to test them with."""

import random
from collections.abc import Iterable

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables of three synthetic test languages.
SYLLABLES = {
    "aa": ["the", "ing", "wh", "st", "er", "ly", "ou"],
    "bb": ["sch", "keit", "ü", "ß", "ein", "zu", "pf"],
    "cc": ["ción", "ñ", "ado", "que", "rr", "os", "í"],
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
