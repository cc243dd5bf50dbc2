"""Strict JSON parsing and validation."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON tokens. The string pattern matches the valid prefix and captures the closing quote, if any.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+("?)'
_SCALAR_PATTERN = (
    r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
)

# JSON parse table, where " is a string token and 0 is any other scalar. Each key is the top stack
# symbol followed by the input token; its value replaces that symbol on the stack. V is a value,
# K is a key, A and O are the start of an array or object, and a and o are their remainders.
_GRAMMAR = {
    **{'V"': "", "V0": "", "V[": "A", "V{": "O", 'K"': "", "::": ""},
    **{'A"': "a", "A0": "a", "A[": "Aa", "A{": "Oa", "A]": "", "a,": "Va", "a]": ""},
    **{'O"': ":Vo", "O}": "", "o,": "K:Vo", "o}": ""},
}


def is_well_formed(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value of any type, in valid UTF-8. Never null.

    Spark's parser is fast but rejects deep nesting, long numbers and long keys, so rejected text
    falls back to validation against the JSON grammar.
    """
    is_json = is_parsable(text) | _matches_json_grammar(text)
    return F.coalesce(F.is_valid_utf8(text) & is_json, F.lit(False))


def is_parsable(text: Column) -> Column:
    """Return true if `text` is exactly one JSON value within the limits of Spark's parser.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array with a sentinel derived from its hash, which must parse as the second element. The
    struct schema lets the parser skip an object without materializing it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    second_as_struct = F.get(
        F.from_json(wrapped_json, "array<struct<_seal:string>>", STRICT_JSON_OPTIONS), 1
    )
    second_as_string = F.get(
        F.from_json(wrapped_json, "array<string>", STRICT_JSON_OPTIONS), 1
    )
    return (
        F.coalesce(
            second_as_struct["_seal"], F.get_json_object(second_as_string, "$._seal")
        )
        == sentinel
    )


def _matches_json_grammar(text: Column) -> Column:
    # Each string emits an invalid '?' token, which is removed only if a closing quote follows.
    masked_text = F.regexp_replace(text, _STRING_PATTERN, "?$1")
    tokens = F.regexp_replace(
        F.regexp_replace(masked_text, _SCALAR_PATTERN, "0"), r'[ \t\n\r]+|\?(?=")', ""
    )
    grammar = constant(_GRAMMAR, "map<string, string>")

    def consume_token(stack: Column, token: Column) -> Column:
        replacement = F.try_element_at(
            grammar, F.concat(F.left(stack, F.lit(1)), token)
        )
        return F.concat(replacement, F.substr(stack, F.lit(2)))

    def is_valid_sequence(token_sequence: Column) -> Column:
        # Most malformed documents are truncated, which a bracket count detects far more cheaply.
        length_without_open, length_without_close = (
            F.octet_length(F.translate(token_sequence, brackets, ""))
            for brackets in ("[{", "]}")
        )
        return (length_without_open == length_without_close) & (
            F.aggregate(F.split(token_sequence, ""), F.lit("V"), consume_token) == ""
        )

    return F.exists(F.array(tokens), is_valid_sequence)


def constant(value: object, ddl: str) -> Column:
    """Encode a list or mapping as a single literal to avoid one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def is_json_null(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r")) == "null"
