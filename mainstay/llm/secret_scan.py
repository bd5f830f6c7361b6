"""Detect and redact credentials using only DataFrame operations, without shuffling the texts.

Three regexes match password assignments, access keys and hex strings. In addition, every long sequence of key
characters is tested for randomness. The tests have less power on short strings, so each encoding and length bucket
has its own cutoff, fitted on the whole corpus to control the false discovery rate.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.corpus import with_updated_text
from mainstay.llm.expressions import let, running_sums
from mainstay.llm.randomness import detect_encoding, randomness_p_value
from mainstay.operators.frames import aggregate, derive

# Secret kind -> (regex, capture group holding the secret, minimum secret length). The group must end the match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
KINDS = [*PATTERNS, "random"]
_LENGTH_CLASSES = 4
_MIN_TESTABLE_LENGTH = 8


@dataclass(frozen=True)
class ScanSettings:
    """Settings for testing tokens of at least `min_length` key characters for randomness.

    A token's grade is floor(-log2(p-value)): 0 for p > 1/2, 1 for p > 1/4, and so on. The false discovery rate cannot
    be estimated from few candidates, so reported grades are also capped at `worst_grade` for tokens under 32
    characters, plus two for each doubling in length. This cap misses one in 2 ** (`worst_grade` + 1) random keys.
    With a `worst_grade` of 30 or more, only `false_discovery_rate` applies.
    """

    false_discovery_rate: float = 0.05
    min_length: int = 20
    worst_grade: int = 5

    def __post_init__(self):
        if not 0 <= self.false_discovery_rate < 1:
            raise InputError("the false discovery rate must be at least 0 and below 1")
        if self.min_length < _MIN_TESTABLE_LENGTH:
            raise InputError(
                f"strings under {_MIN_TESTABLE_LENGTH} characters cannot be tested for randomness"
            )

    @property
    def candidate(self) -> str:
        return f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{self.min_length},}}"


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each leftmost, non-overlapping match's `start` and exclusive `end`, with its capture group as `value`."""

    def build_match_struct(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            value.alias("value"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(
            F.size(matches) > 0, let(segment_lengths, running_sums)
        ).otherwise(F.array().cast("array<int>"))
        return F.zip_with(matches, ends, build_match_struct)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _matches_to_spans(
    matches: Column, kind: str, predicate, values_only: bool = False
) -> Column:
    def to_span(match: Column) -> Column:
        start = match.end - F.length(match.value) if values_only else match.start
        return F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            match.end.alias("end"),
        )

    return F.transform(F.filter(matches, lambda match: predicate(match.value)), to_span)


def _pattern_spans(text: Column, kind: str, values_only: bool) -> Column:
    pattern, group, min_length = PATTERNS[kind]
    return _matches_to_spans(
        _find_matches(text, pattern, group),
        kind,
        lambda value: F.length(value) >= min_length,
        values_only,
    )


def _grade_token(token: Column, settings: ScanSettings) -> Column:
    """Return a token's `stratum` (encoding and length bucket), `grade`, and maximum grade for its length (`worst`)."""
    length_bucket = F.least(
        F.floor(F.log2((F.length(token) + 0.5) / 16)), F.lit(_LENGTH_CLASSES - 1)
    )
    return let(
        detect_encoding(token),
        lambda encoding: F.struct(
            F.concat_ws("/", encoding, length_bucket).alias("stratum"),
            F.floor(
                F.abs(
                    F.log2(F.greatest(randomness_p_value(token, encoding), F.lit(1e-9)))
                )
            ).alias("grade"),
            (settings.worst_grade + 2 * length_bucket).alias("worst"),
        ),
    )


def fit_randomness_cutoffs(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> dict[str, int]:
    """Fit an exclusive grade cutoff for each stratum that needs one, using all distinct candidates in the corpus.

    Half of all random strings have grade 0 and almost no ordinary strings do, so the grade 0 count estimates the
    number of random strings, as in Storey's estimator. Candidates admitted beyond the expected number are treated as
    false positives. The count has a margin of two standard errors, so that a few real keys are not rejected by chance.
    """
    tokens_df = docs.select(
        F.explode_outer(
            F.regexp_extract_all("text", F.lit(settings.candidate), 0)
        ).alias("token")
    )
    graded_df = (
        tokens_df.dropna()
        .distinct()
        .select(F.inline(F.array(_grade_token(F.col("token"), settings))))
    )
    counts_df = derive(
        aggregate(
            graded_df.filter("grade <= worst"), ["stratum", "grade"], n="count(*)"
        ),
        admitted="sum(n) OVER (PARTITION BY stratum ORDER BY grade)",
        best="sum(IF(grade = 0, n, 0)) OVER (PARTITION BY stratum) + 1",
    )
    expected_count_expr = "2 * (best + 2 * sqrt(best)) * (1 - pow(0.5, grade + 1))"
    above_fdr_df = counts_df.filter(
        f"1 - {expected_count_expr} / admitted > {settings.false_discovery_rate}"
    )
    # Safe to collect: there is at most one row per encoding and length bucket.
    return dict(aggregate(above_fdr_df, ["stratum"], grade="min(grade)").collect())


def secret_spans(
    text: Column,
    cutoffs: Mapping[str, int],
    settings: ScanSettings,
    values_only: bool = False,
) -> Column:
    """Return an array of (`kind`, `start`, `end`) spans, sorted by start and then in `KINDS` order.

    Offsets are in code points and `end` is exclusive. An assignment's span starts at its keyword, or at the assigned
    value if `values_only` is set.
    """
    text = F.coalesce(text, F.lit(""))
    cutoff_map = F.create_map(
        *(F.lit(item) for pair in cutoffs.items() for item in pair)
    ).cast("map<string, long>")

    def is_below_cutoff(graded: Column) -> Column:
        return graded.grade < F.coalesce(
            F.try_element_at(cutoff_map, graded.stratum), graded.worst + 1
        )

    random_spans = _matches_to_spans(
        _find_matches(text, settings.candidate),
        "random",
        lambda token: let(_grade_token(token, settings), is_below_cutoff),
    )
    return F.transform(
        F.sort_array(
            F.concat(
                *(_pattern_spans(text, kind, values_only) for kind in PATTERNS),
                random_spans,
            )
        ),
        lambda span: F.struct(
            F.lit(KINDS)[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def find_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` in its full text. Spans of different kinds may overlap.

    Null or empty texts have no spans. Rows with null ids and duplicate rows are reported normally, and duplicates do
    not affect the cutoffs. Other columns are ignored. Empty input produces an empty result.
    """
    spans = secret_spans(
        F.col("text"), fit_randomness_cutoffs(docs, settings), settings
    )
    # Wrap in a generator (explode) so that downstream filters and projections do not rescan the text.
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Merge overlapping or adjacent spans and replace each with `placeholder`, in time linear in the text length."""

    def make_boundary(position: Column, delta: int) -> Column:
        return F.struct(position.alias("place"), F.lit(delta).alias("step"))

    def find_split_offsets(boundaries: Column) -> Column:
        depths = let(boundaries.step, running_sums)
        outer_boundaries = let(
            depths,
            lambda d: F.filter(
                boundaries, lambda boundary, i: (d[i] == 0) | (d[i] == boundary.step)
            ),
        )
        return F.concat(
            F.array(F.lit(0)), outer_boundaries.place, F.array(F.length(text))
        )

    def extract_unredacted(offsets: Column, chars: Column) -> Column:
        start_indices = F.sequence(F.lit(0), F.size(offsets) - 2, F.lit(2))
        return F.transform(
            start_indices,
            lambda i: F.array_join(
                F.slice(chars, offsets[i] + 1, offsets[i + 1] - offsets[i]), ""
            ),
        )

    # Starts use -1 and ends use +1, so that starts sort first at the same position and adjacent spans merge.
    boundaries = F.sort_array(
        F.flatten(
            F.transform(
                spans,
                lambda span: F.array(
                    make_boundary(span.start, -1), make_boundary(span.end, 1)
                ),
            )
        )
    )
    segments = let(
        let(boundaries, find_split_offsets),
        lambda offsets: let(
            F.split(text, ""), lambda chars: extract_unredacted(offsets, chars)
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, placeholder)).otherwise(
        text
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects in `text` with `placeholder`, keeping all rows and columns.

    Null texts stay null, and assignments keep their keyword. If an `n_chars` column exists, it is updated for
    modified texts.
    """
    spans = secret_spans(
        F.col("text"),
        fit_randomness_cutoffs(docs, settings),
        settings,
        values_only=True,
    )
    redacted_text = let(
        spans,
        lambda detected_spans: _redact_spans(
            F.col("text"), detected_spans, placeholder
        ),
    )
    return with_updated_text(
        docs.select(F.struct("*").alias("row"), "text"), redacted_text
    )
