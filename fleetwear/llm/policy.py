"""Default URL rules and mixture weights for the predefined queries and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from fleetwear.llm.mixing import MixtureLevel, MixtureRecipe

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Target shares of training tokens by document form, then by language within each form.
FORM_WEIGHTS = {"snippet": 0.1, "article": 0.6, "long_form": 0.3}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.05


def classify_document_form(word_count: Column) -> Column:
    """Classify a document by word count. Used as the fallback domain for documents that have none."""
    return (
        when(word_count < 128, "snippet")
        .when(word_count < 1024, "article")
        .otherwise("long_form")
    )


def build_training_recipe(domain: Column | str) -> MixtureRecipe:
    """Build a recipe weighted by domain, then `lang`, then evenly by `source`.

    The budget is the total token count of the corpus, and each document is sampled for at most two epochs.
    """
    levels = [
        MixtureLevel(domain, FORM_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return MixtureRecipe(levels, max_epochs=2)
