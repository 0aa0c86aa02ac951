"""Generate counterfactual sentences by substituting identity terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    pmod,
    split,
    transform,
    try_element_at,
)

from tracklag.llm.frames import sanitize_text

# Neutral, lowercase English identity terms. Terms in the same tuple can replace each other.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "british",
        "chinese",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


def generate_counterfactuals(
    docs_df: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, seed: int = 0
) -> DataFrame:
    """Return each `sentence` containing an identity term, with its `swapped` counterfactual.

    Both are normalized to lowercase words. Each term is replaced by another from its group,
    chosen by a hash of the sentence. A term that appears in several groups uses the last one.
    """
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
        if len(set(group)) > 1
    }
    terms = lit(list(alternatives)).cast("array<string>")
    substitutes = lit([" ".join(choices) for choices in alternatives.values()]).cast(
        "array<string>"
    )

    def swap_term(word):
        choices = split(try_element_at(map_from_arrays(terms, substitutes), word), " ")
        return coalesce(get(choices, pmod("draw", array_size(choices))), word)

    return (
        docs_df.select(
            explode(split(lower(sanitize_text()), r"[.!?\n]")).alias("sentence")
        )
        .select(split("sentence", r"[^\p{L}\p{N}]+").alias("words"))
        .filter(arrays_overlap("words", terms))
        .withColumn("draw", F.hash(lit(seed), "words"))
        .select(
            array_join("words", " ").alias("sentence"),
            array_join(transform("words", swap_term), " ").alias("swapped"),
        )
    )
