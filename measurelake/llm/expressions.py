"""Column expressions for arrays and spans (half-open ranges stored as ``start``/``end`` structs)."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

_SUM_CHUNK_SIZE = 256
_HASH_RANGE = 2**40


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(F.array(value), func)[0]


def numbers(values: Iterable[float]) -> Column:
    """Build an array of doubles from one string, which is cheap to send and is constant-folded."""
    return split(lit(",".join(f"{value:.6g}" for value in values)), ",").cast(
        "array<double>"
    )


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so long arrays are summed in chunks.
    """

    def scan(terms: Column, start: Column) -> Column:
        return aggregate(
            terms,
            F.array(start.cast("long")),
            lambda sums, term: concat(sums, F.array(element_at(sums, -1) + term)),
        )

    def split_into_chunks(array: Column) -> Column:
        chunk_starts = sequence(lit(1), F.size(array) + 1, lit(_SUM_CHUNK_SIZE))
        return transform(chunk_starts, lambda pos: F.slice(array, pos, _SUM_CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: total(chunk))
        return zip_with(
            chunks,
            F.slice(scan(totals, lit(0)), 1, F.size(chunks)),
            lambda chunk, start: F.slice(scan(chunk, start), 2, _SUM_CHUNK_SIZE),
        )

    return flatten(once(once(values, split_into_chunks), scan_chunks))


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    return total(transform(spans, lambda bounds: bounds["end"] - bounds["start"]))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    def sort_bounds(all_spans: Column) -> Column:
        return span(sort_array(all_spans["start"]), sort_array(all_spans["end"]))

    return once(once(spans, sort_bounds), merge)


def excerpts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of code points.

    Finding an offset in UTF-8 requires a scan from the start, so the text is sliced as UTF-32.
    """

    def extract_span(utf32: Column, bounds: Column) -> Column:
        start = (4 * bounds["start"] + 1).cast("int")
        size = 4 * (bounds["end"] - bounds["start"])
        # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
        with_bom = concat(
            lit(b"\x00\x00\xfe\xff"), substring(utf32, start, size.cast("int"))
        )
        return decode(with_bom, "UTF-32")

    encoded = encode(make_valid_utf8(text), "UTF-32")
    return once(
        encoded,
        lambda utf32: transform(spans, lambda bounds: extract_span(utf32, bounds)),
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Downsample to about ``max_rows`` rows if needed, by key hash so retries are deterministic."""
    threshold = _HASH_RANGE * max_rows // max(df.count(), max_rows, 1)
    return df.filter(
        pmod(xxhash64(lit("sample"), *key_cols), lit(_HASH_RANGE)) < threshold
    )
