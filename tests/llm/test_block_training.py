"""Test the held-out accuracy of the fitted block classifier on synthetic pages."""

from __future__ import annotations

from random import Random

import pytest

from indexmill.llm.block_training import fit_block_weights
from indexmill.llm.main_text import WEIGHTS, extract_page_text
from tests.llm.corpus import documents, generate_prose

PAGES_SCHEMA = "html string, text string"


def generate_recipe_page(rng):
    """Return a recipe page's HTML and main text. The steps mention cookies to resemble a consent banner."""

    def generate_line(n_words):
        return " ".join(generate_prose(rng, n_words).split())

    title = generate_line(4)
    intro = generate_line(rng.randint(30, 90))
    steps = [
        f"{generate_line(rng.randint(2, 6))} cookies" for _ in range(rng.randint(3, 7))
    ]
    menu = "".join(
        f"<li><a href=/>{generate_line(3)}</a>" for _ in range(rng.randint(2, 6))
    )
    article = f"<h1>{title}</h1><p>{intro}</p><ol><li>{'<li>'.join(steps)}</ol>"
    return (
        f"<ul>{menu}</ul><div>{article}</div><div>{generate_line(9)}</div>",
        " ".join([title, intro, *steps]),
    )


def test_fitted_weights_outperform_defaults_on_held_out_pages(spark):
    rng = Random(1)
    training, held_out = (
        [generate_recipe_page(rng) for _ in range(60)] for _ in range(2)
    )
    edge_cases = [training[0], (None, "x"), ("<p>x", None), ("", "")]
    weights = fit_block_weights(documents(spark, training + edge_cases, PAGES_SCHEMA))
    assert sum(extract_page_text(html) == text for html, text in held_out) < 30
    assert [extract_page_text(html, weights) for html, _ in held_out] == [
        text for _, text in held_out
    ]
    assert weights.in_furniture == pytest.approx(WEIGHTS.in_furniture)


@pytest.mark.parametrize("rows", [[], [(None, None)], [("<p>Nothing to read", "")]])
def test_returns_default_weights_when_a_class_is_missing(spark, rows):
    assert fit_block_weights(documents(spark, rows, PAGES_SCHEMA)) == WEIGHTS
