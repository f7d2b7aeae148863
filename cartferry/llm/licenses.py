"""Detect the license of every file in a set of repositories, using only built-in Spark functions.

Candidate passages are matched to templates by cosine similarity of sparse TF-IDF vectors over
unigrams and bigrams. Licenses in the same family differ by a word or a number, which barely affects
the similarity, so a template's version and qualifiers must also match. A file that grants no license
inherits from the license file in its nearest enclosing directory.

Headers are heavily duplicated, so each distinct passage is scored once. Similarly, inheritance is
resolved per directory and then joined back to the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartferry.functions.text import null_to_empty
from cartferry.llm.license_texts import (
    PROPRIETARY,
    QUALIFIER_PATTERNS,
    SPDX_TAG,
    TEMPLATES,
    VERSION_PATTERN,
)
from cartferry.llm.rows import doc_id, text
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.operators.skew import lookup_join, salted_join, repartition_by_keys

MIN_SIMILARITY = 0.7

# Minimum similarity gap between the best license and any other with matching version and qualifiers.
SIMILARITY_MARGIN = 0.01

# SPDX tags contain identifiers rather than prose, so they require a near-exact match.
TAG_SIMILARITY = 0.999

# License terms that were found but not identified. Inherited like any other license, because files
# under an unidentified license file are not covered by a license higher up the directory tree.
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(lesser|lib|md|rst|txt))?$"
)

# Only passages containing one of these keywords are candidates. Every template contains one.
KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|gpl|cc[ -]by|cc0"
)

# A comment block ends at an empty line, and a paragraph at a line without letters or digits.
PASSAGE_DELIMITERS = (r"\n[ \t\r]*+\n", r"\n[^\p{L}\p{N}\n]*+\n", r"\n")

TERM_PATTERN = r"[0-9]++(?:\.[0-9]++)?|\p{L}++"

# SPDX license expression syntax. Exceptions and "or later" are stripped, as they only add permissions.
OPERATORS = ("AND", "OR", "(", ")")
OPERAND_PATTERN = r"\(*+\w[\w.+-]*+\)*+"
EXPRESSION_PATTERN = rf"{SPDX_TAG}[ \t]*+({OPERAND_PATTERN}(?: ++(?i:AND|OR|WITH) ++{OPERAND_PATTERN})*+)"
LICENSE_MODIFIER_PATTERN = r"(?i) +WITH +[\w.-]+|-only\b|-or-later\b|\+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    keyword_pattern: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``(doc_id, repo, path, license, origin, similarity, license_path)`` for each input row.

    ``files`` has ``doc_id``, ``repo``, ``path`` and ``text`` columns; ``templates`` are (license,
    text) pairs. Every line, paragraph and comment block matching ``keyword_pattern`` is scored,
    regardless of its position or the file's length. License files are also scored as a whole. A
    passage that reaches ``min_similarity`` is 'NOASSERTION' if no template at that threshold matches
    its version and qualifiers, or if two licenses tie within ``SIMILARITY_MARGIN``.

    The order of precedence is: an SPDX tag, the passage with the greatest overlap with its template,
    the nearest license file, and finally a bare "All rights reserved". Ties between passages or
    license files are broken by license name, then by path.

    ``origin`` is 'header' or 'license_file' for a license declared in the file itself, 'inherited',
    or 'none' when the license is null. Null or empty text declares no license. A null path is placed
    at the repository root, and a null ``repo`` is treated as a repository of its own. Ids may be
    null, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def build() -> DataFrame:
        parsed_files = settle(_with_passages(files, keyword_pattern))
        operands = F.transform(
            "tag", lambda token: F.concat(F.lit(f"{SPDX_TAG} "), token)
        )
        exploded = F.posexplode(F.concat(operands, "passages")).alias(
            "place", "passage"
        )
        passages = parsed_files.select(
            "serial", F.size("tag").alias("operands"), exploded
        )
        passages = passages.withColumn("digest", F.unhex(F.md5("passage")))
        matches = settle(_best_templates(passages, templates, min_similarity))
        match = F.struct("license", "similarity", "evidence")
        in_tag = F.col("place") < F.col("operands")
        precedence = F.struct(
            F.col("license") == PROPRIETARY, -F.col("evidence"), match
        )
        is_tag_match = in_tag & (F.col("similarity") >= TAG_SIMILARITY)
        file_matches = (
            salted_join(passages.drop("passage"), matches, "digest")
            .groupBy("serial")
            .agg(
                F.min_by(match, F.when(~in_tag, precedence)).alias("found"),
                F.collect_list(
                    F.when(is_tag_match, F.struct("place", "license"))
                ).alias("named"),
            )
        )
        joined = parsed_files.drop("passages").join(file_matches, "serial", "left")
        return _inherit_licenses(
            settle(
                joined.withColumns(_declared_license()).drop("found", "named", "tag")
            )
        )

    return materialize_and_cleanup(build)


def _declared_license() -> dict[str, Column]:
    """Derive a file's license columns from its SPDX ``tag``, or else its best passage (``found``)."""

    def resolve_token(token: Column, position: Column) -> Column:
        license_id = F.try_element_at(F.map_from_entries("named"), position)
        operator = F.when(F.upper(token).isin(*OPERATORS), F.upper(token))
        return F.coalesce(operator, license_id, F.lit(UNRECOGNISED))

    joined_tokens = F.array_join(F.transform("tag", resolve_token), " ")
    expression = F.regexp_replace(joined_tokens, r"(?<=\() | (?=\))", "")
    has_tag, match = F.size("tag") > 0, F.col("found")
    is_proprietary = ~has_tag & (match["license"] == PROPRIETARY)
    # "All rights reserved" does not imply proprietary if the file also mentions an unidentified license.
    is_unknown = is_proprietary & F.col("speaks_of_license") | F.isnull(match) & F.col(
        "is_license_file"
    )
    license = (
        F.when(has_tag, expression)
        .when(is_unknown, UNRECOGNISED)
        .otherwise(match["license"])
    )
    similarity = F.when(has_tag, F.when(F.size("named") > 0, 1.0)).when(
        ~is_unknown, match["similarity"]
    )
    return {
        "license": license,
        "similarity": similarity,
        "evidence": match["evidence"],
        "inherits": ~F.col("is_license_file") & F.coalesce(is_proprietary, F.lit(True)),
    }


def _with_passages(files: DataFrame, keyword_pattern: str) -> DataFrame:
    """Extract each file's directory, candidate license passages and SPDX tag tokens."""
    repo, path = (F.col(name).cast("string").alias(name) for name in ("repo", "path"))
    segments = F.filter(
        F.split(null_to_empty(path), "/"), lambda segment: ~segment.isin("", ".")
    )
    with_segments = files.select(doc_id(), repo, path, text(), segments.alias("steps"))

    # Use the repository as the first segment of the directory path.
    root = F.array(null_to_empty(F.concat(F.lit("/"), "repo")))
    dir_segments = F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0)))
    is_license_file = null_to_empty(F.try_element_at("steps", F.lit(-1))).rlike(
        LICENSE_FILE_PATTERN
    )
    full_text = F.array(F.when(is_license_file, F.col("text")))
    chunks = F.array_distinct(
        F.concat(full_text, *(F.split("text", sep) for sep in PASSAGE_DELIMITERS))
    )
    passages = F.when(
        F.col("text").rlike(keyword_pattern),
        F.filter(chunks, lambda c: c.rlike(keyword_pattern)),
    )
    tags = F.array_distinct(F.regexp_extract_all("text", F.lit(EXPRESSION_PATTERN)))
    tags = F.transform(
        tags, lambda tag: F.regexp_replace(tag, LICENSE_MODIFIER_PATTERN, "")
    )
    expression = F.array_join(tags, ") AND (")
    expression = F.when(
        F.size(tags) > 1, F.format_string("(%s)", expression)
    ).otherwise(expression)
    expression = F.when(F.col("text").contains(SPDX_TAG), expression).otherwise("")
    return with_segments.select(
        *("doc_id", "repo", "path"),
        F.concat(root, dir_segments).alias("directory"),
        is_license_file.alias("is_license_file"),
        passages.alias("passages"),
        F.regexp_extract_all(expression, F.lit(r"[()]|[\w.-]++"), 0).alias("tag"),
        # The generated id is stable once the DataFrame is materialized.
        F.monotonically_increasing_id().alias("serial"),
    ).withColumn(
        "speaks_of_license", F.exists("passages", lambda p: p.rlike("(?i)licen[cs]"))
    )


def _term_frequencies(df: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """Return each passage's unigrams and bigrams as ``term``, with sublinear frequency ``tf``."""
    normalized = F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))
    tokenized = df.select(
        *key_cols,
        F.regexp_extract_all(normalized, F.lit(TERM_PATTERN), 0).alias("words"),
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words",
        next_words,
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    terms = tokenized.select(
        *key_cols, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of ``term``, its ``idf`` across licenses and its template ``postings``."""
    licenses, texts = (F.lit([pair[i] for pair in templates]) for i in (0, 1))
    pairs = F.arrays_zip(licenses, texts).cast(
        "array<struct<license: string, text: string>>"
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    annotated = templates_df.select("template", "pair.*").withColumn(
        "marks", _extract_qualifiers_and_versions("text")
    )
    terms = _term_frequencies(annotated, ["template", "license", "marks"], "text")
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    weighted = terms.withColumn("idf", _idf(doc_freq, templates)).withColumn(
        "norm", F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    )
    posting = F.struct("template", "license", "marks", "norm", weight.alias("weight"))
    return weighted.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )


def _extract_qualifiers_and_versions(text_col: str) -> Column:
    """Return a struct of the text's ``qualifiers`` bitmask and the distinct ``versions`` it mentions."""
    lowered = F.lower(text_col)
    bitmask = sum(
        lowered.rlike(pattern).cast("int") * 2**bit
        for bit, pattern in enumerate(QUALIFIER_PATTERNS)
    )
    versions = F.regexp_extract_all(lowered, F.lit(VERSION_PATTERN), 0).cast(
        "array<decimal(2, 1)>"
    )
    return F.struct(
        bitmask.alias("qualifiers"), F.array_distinct(versions).alias("versions")
    )


def _idf(doc_freq: Column, templates: Sequence[tuple[str, str]]) -> Column:
    return 1 + F.log((1 + len({license for license, _ in templates})) / (1 + doc_freq))


def _best_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``(digest, license, similarity, evidence)`` for each passage that matches a template."""
    index = settle(_build_template_index(passages.sparkSession, templates).coalesce(1))
    # Every grouping key below starts with the digest, so a passage's terms stay in one partition.
    distinct_passages = repartition_by_keys(
        passages.select("digest", "passage").distinct(), "digest"
    )
    terms = _term_frequencies(distinct_passages, ["digest"], "passage")
    # Out-of-vocabulary terms, such as a copyright holder's name, get the IDF of a term in every template.
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    # Add a null-template posting to each term to accumulate the passage's squared norm.
    dot_products = (
        lookup_join(terms, index, "term", "left")
        .withColumn(
            "postings",
            F.concat(F.array(F.lit(None)), F.coalesce("postings", F.array())),
        )
        .select("digest", weight.alias("own"), F.inline("postings"))
        .groupBy("digest", "template", "license", "marks", "norm")
        .agg(F.sum(F.col("own") * F.coalesce("weight", "own")).alias("product"))
    )
    projection = F.round(F.col("product") / F.col("norm"), 9)
    match = F.struct((-projection).alias("behind"), "license", "product", "marks")
    ranked = dot_products.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.when(F.isnotnull("template"), match))).alias(
            "ranking"
        ),
        F.sqrt(F.max(F.when(F.col("template").isNull(), F.col("product")))).alias(
            "length"
        ),
    )

    def cosine_similarity(match: Column) -> Column:
        return F.round(-match["behind"] / F.col("length"), 6)

    def is_compatible(match: Column) -> Column:
        template_attrs = match["marks"]
        passage_attrs = F.col("own")
        missing_versions = F.array_except(
            template_attrs["versions"], passage_attrs["versions"]
        )
        return (template_attrs["qualifiers"] == passage_attrs["qualifiers"]) & (
            F.size(missing_versions) == 0
        )

    closest = F.get("ranking", 0)
    best = F.get("agreeing", 0)
    alternatives = F.filter(
        "agreeing", lambda match: match["license"] != best["license"]
    )
    margin = cosine_similarity(best) - F.coalesce(
        cosine_similarity(F.get(alternatives, 0)), F.lit(0.0)
    )
    is_confident = (cosine_similarity(best) >= min_similarity) & (
        margin >= SIMILARITY_MARGIN
    )
    selected = F.when(is_confident, best).otherwise(
        closest.withField("license", F.lit(UNRECOGNISED))
    )
    # A notice fragment that only lacks the version must not outrank the passage that includes it.
    lacks_version = (F.size("own.versions") == 0) & (
        F.size(closest["marks"]["versions"]) > 0
    )
    has_no_qualifier_conflict = F.col("own.qualifiers").isin(
        0, closest["marks"]["qualifiers"]
    )
    is_fragment = (
        ~is_confident.eqNullSafe(True) & lacks_version & has_no_qualifier_conflict
    )
    return (
        ranked.filter(cosine_similarity(closest) >= min_similarity)
        .join(distinct_passages, "digest")
        .withColumn(
            "own", F.explode(F.array(_extract_qualifiers_and_versions("passage")))
        )
        .withColumn("agreeing", F.filter("ranking", is_compatible))
        .select(
            "digest",
            selected["license"].alias("license"),
            cosine_similarity(selected).alias("similarity"),
            F.when(is_fragment, 0.0)
            .otherwise(F.round(selected["product"], 6))
            .alias("evidence"),
        )
    )


def _inherit_licenses(files: DataFrame) -> DataFrame:
    """Apply the nearest enclosing directory's license file to files that grant no license themselves."""
    license_info = F.struct("license", "path", "similarity")
    precedence = F.struct(-F.coalesce("evidence", F.lit(0.0)), license_info)
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min_by(license_info, precedence).alias("above"))
    )
    ancestor_paths = F.transform(
        "directory", lambda _, depth: F.slice("directory", 1, depth + 1)
    )
    directories = settle(files.filter("inherits").select("directory").distinct())
    ancestors = directories.withColumn("ancestor", F.explode(ancestor_paths))
    nearest_licenses = settle(
        salted_join(ancestors, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("above", F.size("ancestor")).alias("above"))
    )
    is_inherited = F.col("inherits") & F.col("above").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(is_inherited, "inherited")
        .when(F.col("license").isNotNull(), "header")
        .otherwise("none")
    )
    effective_license = F.when(is_inherited, F.col("above")).when(
        F.col("license").isNotNull(), license_info
    )
    return salted_join(files, nearest_licenses, "directory", "left").select(
        *("doc_id", "repo", "path"),
        effective_license["license"].alias("license"),
        origin.alias("origin"),
        effective_license["similarity"].alias("similarity"),
        effective_license["path"].alias("license_path"),
    )
