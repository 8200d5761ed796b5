"""Licence detection using the Dice coefficient of word bigrams. Uses only DataFrame functions, in a single scan."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.llm.columns import text_or_empty
from floorledger.llm.license_templates import default_templates

WORD = r"[\p{L}\p{N}]+"
# A line with no words, such as an empty line in a comment block, ends a paragraph.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"[.!?|]\s"
# The copyright holder is irrelevant to the licence terms, so it is stripped up to the end of the sentence.
COPYRIGHT_HOLDER = r"copyright +(?:\(c\)|©|\d{4})[^\n.]*+"

_TEMPLATE_SCHEMA = "license_id string, bigrams array<long>"
_OPEN_SPAN_SCHEMA = "first int, ordinal int, bigrams array<long>, earlier_size int"
_SPAN_MATCH_SCHEMA = "dice double, shared int, license_id string, template int, first int, last int, ordinal int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the primary ``license_id``, its ``dice`` score and all ``matches`` for each row of ``docs``.

    Each sentence within a line, each line, each paragraph and the full text is compared with ``templates``, a
    sequence of (licence ID, text) pairs. Case, punctuation, the spelling of "licence" and the copyright holder are
    ignored. A passage matches its most similar template if the Dice coefficient of their bigram sets is at least
    ``min_dice``. ``matches`` is sorted by descending score. Each entry holds ``dice``, the ``shared`` bigram count,
    ``license_id``, the ``unit`` and its zero-based ``ordinal`` (for a sentence, the index of its line).

    Every span of consecutive sentences and lines is also compared, including across paragraphs, so a licence text
    or wrapped notice is detected in a document of any length. A span's ``unit`` is ``run`` and its ``ordinal`` is the
    index of its first line. A span is omitted if it duplicates one of the matches above, or overlaps a
    higher-scoring span that has the same template or at least as many shared bigrams.

    The primary licence comes from the match with the most shared bigrams, so a reworded licence text ranks higher
    than an "All rights reserved" line above it. Ties are broken by highest score, then by greatest ``license_id``.

    Null, empty or unmatched text yields a null licence and no matches. Templates with fewer than two words never
    match. Rows are scanned independently, regardless of ``doc_id``. Other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    compiled_templates = _compile_templates(
        docs.sparkSession, default_templates() if templates is None else templates
    )
    normalized_df = docs.select("doc_id", _normalize_text().alias("text"))
    matches_df = normalized_df.select(
        "doc_id",
        _find_matches(_extract_passages(), compiled_templates, min_dice).alias(
            "matches"
        ),
    )
    primary = F.expr(
        "array_max(transform(matches, found -> struct(found.shared AS shared, found AS found))).found"
    )
    return matches_df.select(
        "doc_id",
        primary["license_id"].alias("license_id"),
        primary["dice"].alias("dice"),
        "matches",
    )


def _normalize_text() -> Column:
    return F.regexp_replace(
        F.replace(F.lower(text_or_empty()), F.lit("licenc"), F.lit("licens")),
        COPYRIGHT_HOLDER,
        "",
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _hash_bigrams(words: Column) -> Column:
    bigram_count = F.greatest(F.array_size(words) - 1, F.lit(0))
    return F.array_distinct(
        F.transform(
            F.slice(words, 2, bigram_count), lambda word, i: F.xxhash64(words[i], word)
        )
    )


def _struct_array_lit(records: list[dict], schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Convert templates to bigram sets using the same expressions that are applied to documents."""
    template_array = _struct_array_lit(
        [{"license_id": name, "text": text} for name, text in templates],
        "license_id string, text string",
    )
    words_df = (
        spark.range(1)
        .select(F.inline(template_array))
        .select("license_id", _tokenize(_normalize_text()).alias("words"))
    )
    bigrams_df = words_df.select(
        "license_id", _hash_bigrams(F.col("words")).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _extract_passages() -> Column:
    """Extract each line, each multi-line paragraph, and the full text if it has multiple paragraphs."""

    def to_passages(unit: str, texts: Column) -> Column:
        unit_col = F.lit(unit).alias("unit")
        return F.transform(
            texts,
            lambda text, ordinal: F.struct(
                unit_col, ordinal.alias("ordinal"), text.alias("text")
            ),
        )

    text = F.col("text")
    passages = F.concat(
        to_passages("line", F.split(text, "\n")),
        F.filter(
            to_passages("paragraph", F.split(text, PARAGRAPH_BREAK)),
            lambda passage: passage["text"].contains("\n"),
        ),
        F.filter(
            to_passages("document", F.array(text)),
            lambda passage: passage["text"].rlike(PARAGRAPH_BREAK),
        ),
    )
    return _with_bigrams(passages)


def _extract_sentences(line: Column) -> Column:
    """Split a line into sentence passages, keeping only those with fewer bigrams than the full line."""
    metadata = F.struct(
        F.lit("sentence").alias("unit"), line["ordinal"].alias("ordinal")
    )
    sentences = F.transform(
        F.split(line["text"], SENTENCE_BREAK),
        lambda text: metadata.withField("text", text),
    )
    line_bigram_count = F.array_size(line["bigrams"])
    return F.filter(
        _with_bigrams(sentences),
        lambda sentence: F.array_size(sentence["bigrams"]) < line_bigram_count,
    )


def _with_bigrams(passages: Column) -> Column:
    tokenized = F.transform(
        passages, lambda passage: passage.withField("words", _tokenize(passage["text"]))
    )
    return F.transform(
        tokenized,
        lambda passage: passage.withField("bigrams", _hash_bigrams(passage["words"])),
    )


def _find_matches(
    passages: Column, compiled_templates: list[dict], min_dice: float
) -> Column:
    templates = _struct_array_lit(compiled_templates, _TEMPLATE_SCHEMA)
    vocabulary = sorted(
        {bigram for template in compiled_templates for bigram in template["bigrams"]}
    )

    def with_known_bigrams(passage: Column) -> Column:
        return passage.withField(
            "known",
            F.filter(passage["bigrams"], lambda bigram: bigram.isin(vocabulary)),
        )

    def within_size_bounds(passage: Column, bigrams: Column) -> Column:
        return (
            _dice_coefficient(
                F.least(F.array_size(passage["known"]), F.array_size(bigrams)),
                passage,
                bigrams,
            )
            >= min_dice
        )

    def find_best_match(passage: Column) -> Column:
        candidates = F.filter(
            templates, lambda template: within_size_bounds(passage, template["bigrams"])
        )
        return F.array_max(
            F.transform(candidates, lambda template: _score_passage(passage, template))
        )

    def with_sentences(passage: Column) -> Column:
        sentences = F.when(
            passage["unit"] == "line",
            F.transform(_extract_sentences(passage), with_known_bigrams),
        )
        return F.concat(F.array(passage), sentences.otherwise(F.array()))

    def match_passages(relevant_passages: Column) -> Column:
        expanded_passages = F.flatten(F.transform(relevant_passages, with_sentences))
        # Prune by upper bound: the best possible template consists of exactly the passage's in-vocabulary bigrams.
        candidate_passages = F.filter(
            expanded_passages,
            lambda passage: within_size_bounds(passage, passage["known"]),
        )
        return F.filter(
            F.transform(candidate_passages, find_best_match),
            lambda match: match["dice"] >= min_dice,
        )

    def match_passages_and_spans(relevant_passages: Column) -> Column:
        # One passage is the full text, so this includes bigrams that cross passage boundaries.
        doc_bigrams = F.array_distinct(F.flatten(relevant_passages["known"]))
        spans = _evaluate_once(
            _filter_candidate_templates(templates, doc_bigrams, min_dice),
            lambda candidates: _find_span_matches(candidates, min_dice),
        )
        all_matches = _evaluate_once(
            match_passages(relevant_passages),
            lambda matches: F.concat(
                matches, _exclude_listed_spans(_select_best_spans(spans), matches)
            ),
        )
        return F.when(F.array_size(relevant_passages) > 0, all_matches).otherwise(
            F.array()
        )

    # If a line has no in-vocabulary bigrams, neither do its sentences, so few lines need to be split.
    relevant_passages = F.filter(
        F.transform(passages, with_known_bigrams),
        lambda passage: F.array_size(passage["known"]) > 0,
    )
    return F.sort_array(
        _evaluate_once(relevant_passages, match_passages_and_spans), asc=False
    )


def _filter_candidate_templates(
    templates: Column, doc_bigrams: Column, min_dice: float
) -> Column:
    """Keep templates whose best possible score, given their overlap with ``doc_bigrams``, reaches ``min_dice``."""

    def can_match(bigrams: Column, available: Column) -> Column:
        shared_count = F.array_size(F.array_intersect(bigrams, available))
        return _evaluate_once(
            shared_count,
            lambda count: 2 * count / (count + F.array_size(bigrams)) >= min_dice,
        )

    return _evaluate_once(
        doc_bigrams,
        lambda available: F.filter(
            templates, lambda template: can_match(template["bigrams"], available)
        ),
    )


def _split_segments() -> Column:
    """Split the text at sentence and line breaks. ``joint`` is the bigram linking a segment to the previous one."""

    def split_line(line: Column, ordinal: Column) -> Column:
        sentences = F.split(line, SENTENCE_BREAK)
        return F.transform(
            sentences,
            lambda text: F.struct(ordinal.alias("ordinal"), text.alias("text")),
        )

    def link_segments(segments: Column) -> Column:
        def with_boundary_bigram(segment: Column, index: Column) -> Column:
            boundary_bigram = F.xxhash64(
                F.element_at(F.get(segments, index - 1)["words"], -1),
                segment["words"][0],
            )
            return segment.withField("at", index).withField("joint", boundary_bigram)

        return F.transform(segments, with_boundary_bigram)

    segments = _with_bigrams(F.flatten(F.transform(F.split("text", "\n"), split_line)))
    return _evaluate_once(
        F.filter(segments, lambda segment: F.array_size(segment["words"]) > 0),
        link_segments,
    )


def _find_span_matches(templates: Column, min_dice: float) -> Column:
    """Find spans that match a template, in a single pass that extends all open spans by one segment at a time.

    A span is closed once it has too many bigrams to match any template. Its bigrams are a superset of those of
    later-starting spans, so it is also closed when it is no larger than the next span. The number of open spans
    is therefore bounded by the template sizes, however long or repetitive the text.
    """

    def count_bigrams(passage: Column) -> Column:
        return F.array_size(passage["bigrams"])

    def extend_spans(spans: Column, segment: Column) -> Column:
        def build_span(
            first_index: Column, ordinal: Column, bigrams: Column, previous_size: Column
        ) -> Column:
            return F.struct(first_index, ordinal, bigrams, previous_size).cast(
                f"struct<{_OPEN_SPAN_SCHEMA}>"
            )

        def append_segment(span: Column) -> Column:
            bigrams = F.array_union(
                span["bigrams"], F.array_append(segment["bigrams"], segment["joint"])
            )
            return build_span(
                span["first"], span["ordinal"], bigrams, count_bigrams(span)
            )

        new_span = build_span(
            segment["at"], segment["ordinal"], segment["bigrams"], F.lit(0)
        )
        return F.concat(F.transform(spans, append_segment), F.array(new_span))

    def prune_spans(spans: Column) -> Column:
        def within_size_limit(span: Column) -> Column:
            return F.exists(
                templates,
                lambda template: _dice_coefficient(
                    count_bigrams(template), span, template["bigrams"]
                )
                >= min_dice,
            )

        return F.filter(
            spans,
            lambda span, i: ~count_bigrams(span).eqNullSafe(
                count_bigrams(F.get(spans, i + 1))
            )
            & within_size_limit(span),
        )

    def find_best_match(span: Column, last_index: Column) -> Column:
        def score_template(template: Column, template_index: Column) -> Column:
            def build_match(shared_count: Column) -> Column:
                fields = (
                    _dice_coefficient(shared_count, span, template["bigrams"]),
                    shared_count,
                    template["license_id"],
                    template_index,
                )
                return F.struct(
                    *fields, span["first"], last_index, span["ordinal"]
                ).cast(f"struct<{_SPAN_MATCH_SCHEMA}>")

            in_bounds = (
                _dice_coefficient(
                    F.least(count_bigrams(span), count_bigrams(template)),
                    span,
                    template["bigrams"],
                )
                >= min_dice
            )
            return F.when(
                in_bounds,
                _evaluate_once(
                    F.array_size(
                        F.array_intersect(template["bigrams"], span["bigrams"])
                    ),
                    build_match,
                ),
            )

        return F.array_max(F.transform(templates, score_template))

    def process_segment(state: Column, segment: Column) -> Column:
        def build_next_state(spans: Column) -> Column:
            changed_spans = F.filter(
                spans, lambda span: count_bigrams(span) > span["earlier_size"]
            )
            best_matches = F.transform(
                changed_spans, lambda span: find_best_match(span, segment["at"])
            )
            matches = F.concat(
                state["found"],
                F.filter(best_matches, lambda match: match["dice"] >= min_dice),
            )
            return F.struct(spans.alias("open"), matches.alias("found"))

        return _evaluate_once(
            _evaluate_once(extend_spans(state["open"], segment), prune_spans),
            build_next_state,
        )

    initial_state = F.struct(
        _struct_array_lit([], _OPEN_SPAN_SCHEMA).alias("open"),
        _struct_array_lit([], _SPAN_MATCH_SCHEMA).alias("found"),
    )
    segments = F.when(F.array_size(templates) > 0, _split_segments()).otherwise(
        F.array()
    )
    return F.aggregate(
        segments, initial_state, process_segment, lambda state: state["found"]
    )


def _select_best_spans(spans: Column) -> Column:
    """Greedily select spans by descending score, skipping any superseded by an overlapping selected span."""

    def add_unless_superseded(selected: Column, span: Column) -> Column:
        def supersedes_span(other: Column) -> Column:
            overlaps = (other["first"] <= span["last"]) & (
                span["first"] <= other["last"]
            )
            return overlaps & (
                (other["template"] == span["template"])
                | (other["shared"] >= span["shared"])
            )

        return F.when(F.exists(selected, supersedes_span), selected).otherwise(
            F.concat(F.array(span), selected)
        )

    return F.aggregate(
        F.sort_array(spans, asc=False),
        _struct_array_lit([], _SPAN_MATCH_SCHEMA),
        add_unless_superseded,
    )


def _exclude_listed_spans(spans: Column, passage_matches: Column) -> Column:
    """Convert spans to matches, dropping those that duplicate a sentence, line, paragraph or document match."""

    def is_duplicate(span: Column, match: Column) -> Column:
        text_prefix = F.array_join(
            F.slice(F.split("text", "\n"), 1, span["ordinal"] + 1), "\n"
        )
        paragraph_index = F.when(
            match["unit"] == "paragraph",
            F.regexp_count(text_prefix, F.lit(PARAGRAPH_BREAK)),
        )
        same_position = (match["unit"] == "document") | (
            match["ordinal"] == paragraph_index.otherwise(span["ordinal"])
        )
        same_scores = (match["dice"] == span["dice"]) & (
            match["shared"] == span["shared"]
        )
        return same_scores & (match["license_id"] == span["license_id"]) & same_position

    def to_match(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("dice", "shared", "license_id")]
        return F.struct(
            *fields, F.lit("run").alias("unit"), span["ordinal"].alias("ordinal")
        )

    return F.transform(
        F.filter(
            spans,
            lambda span: ~F.exists(
                passage_matches, lambda match: is_duplicate(span, match)
            ),
        ),
        to_match,
    )


def _score_passage(passage: Column, template: Column) -> Column:
    shared_count = F.array_size(
        F.array_intersect(template["bigrams"], passage["known"])
    )
    return F.struct(
        _dice_coefficient(shared_count, passage, template["bigrams"]).alias("dice"),
        shared_count.alias("shared"),
        template["license_id"].alias("license_id"),
        passage["unit"].alias("unit"),
        passage["ordinal"].alias("ordinal"),
    )


def _dice_coefficient(shared_count: Column, passage: Column, bigrams: Column) -> Column:
    return F.try_divide(
        2 * shared_count, F.array_size(passage["bigrams"]) + F.array_size(bigrams)
    )
