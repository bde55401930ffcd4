"""Parse JSON envelopes of the form ``{"data": {"<api>": [object or null, ...]}}``.

Spark's ``variant`` is limited to 128 MiB, and ``from_json`` reformats numbers. Tasks therefore only
validate each envelope and split it into raw JSON objects, which Spark then parses individually.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, try_validate_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

_ENVELOPE_SCHEMA = """is_json boolean, is_blank boolean,
    answers array<struct<api: string, is_list: boolean, objects: array<string>>>"""


def parse_envelopes(df: DataFrame, content: Column, *, drop: str = "") -> DataFrame:
    """Parse the API responses under ``data`` in ``content`` into ``answers``, in document order.

    Each response has its ``api``, an ``is_list`` flag, and ``objects``: the raw JSON of each object
    in the list, or of the response itself if it is an object. ``is_json`` is true if the whole text
    is one valid JSON value, and ``is_blank`` if ``data`` is an empty list. Duplicate keys keep the
    last value. Use ``drop`` to exclude the large column that ``content`` is derived from.
    """
    passthrough_schema, envelope_schema = df.drop(drop).schema, StructType.fromDDL(
        _ENVELOPE_SCHEMA
    )
    arrow_type = to_arrow_type(envelope_schema)
    match_whitespace = re.compile(r"[ \t\n\r]*").match

    def reject_token(token):
        raise ValueError(f"unexpected {token!r}")

    def parse_envelope(text, decoder):
        responses, is_blank, pos = {}, False, match_whitespace(text).end()

        def consume(char):
            nonlocal pos
            if matched := text.startswith(char, pos):
                pos = match_whitespace(text, pos + 1).end()
            return matched

        def read_raw_value():
            nonlocal pos
            start, (_, end) = pos, decoder.raw_decode(text, pos)
            pos = match_whitespace(text, end).end()
            return text[start:end]

        def iter_members(closing_char):
            """Yield each key of the open object (empty for arrays). The caller reads the value."""
            is_closed = consume(closing_char)
            while not is_closed:
                key = json.loads(read_raw_value()) if closing_char == "}" else ""
                if closing_char == "}" and not (isinstance(key, str) and consume(":")):
                    reject_token(key)
                yield key.encode(errors="replace")
                if not ((is_closed := consume(closing_char)) or consume(",")):
                    reject_token(text[pos : pos + 1])

        def parse_data():
            nonlocal responses, is_blank
            responses, is_blank = {}, False
            if not consume("{"):
                is_blank = bool(re.fullmatch(r"\[\s*\]", read_raw_value()))
                return
            for api in iter_members("}"):
                is_list = consume("[")
                items = (
                    (read_raw_value() for _ in iter_members("]"))
                    if is_list
                    else [read_raw_value()]
                )
                responses[api] = (
                    api,
                    is_list,
                    [item for item in items if item[0] == "{"],
                )

        if not consume("{"):
            read_raw_value()
        else:
            for key in iter_members("}"):
                parse_data() if key == b"data" else read_raw_value()
        return (
            (True, is_blank, list(responses.values()))
            if pos == len(text)
            else reject_token("rest")
        )

    def try_parse(text, decoder):
        try:
            return parse_envelope(text or "", decoder)
        except (ValueError, RecursionError):
            return False, False, []

    def parse_batches(batches):
        decoder = json.JSONDecoder(parse_constant=reject_token)
        for batch in batches:
            parsed = pa.array(
                [try_parse(text.as_py(), decoder) for text in batch["_text"]],
                arrow_type,
            )
            columns = [*batch.drop_columns("_text").columns, *parsed.flatten()]
            yield pa.record_batch(
                columns, [*passthrough_schema.names, *envelope_schema.names]
            )

    with_text = df.select(
        *passthrough_schema.names, try_validate_utf8(content).alias("_text")
    )
    return with_text.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + envelope_schema.fields)
    )


def get_api_response(api: Column) -> Column:
    """Return the entry in ``answers`` for ``api``, or null if there is none."""
    return get(F.filter("answers", lambda response: response.api == api), 0)
