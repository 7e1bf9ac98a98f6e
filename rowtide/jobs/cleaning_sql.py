"""DuckDB SQL reference queries for the extract cleaning jobs.

DuckDB strings cannot contain invalid UTF-8, so raw bytes are parsed in hexadecimal form.
"""

# UTF-8 patterns from the Unicode standard: a continuation byte, and the first two bytes of
# three- and four-byte sequences.
_CONTINUATION_BYTE = "(?:[89AB].)"
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.)"
_WELL_FORMED = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_ILL_FORMED = f"{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}?|{_THREE_BYTE_PREFIX}|.."

# The windows-1252 characters for bytes 0x80 to 0x9F. All other bytes equal their code point.
_WINDOWS_1252 = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")

REPAIR_TEXT = f"""
    SELECT line_id,
           CASE WHEN raw IS NOT NULL THEN coalesce(array_to_string([
               if(regexp_full_match(piece, '{_WELL_FORMED}'), decode(unhex(piece)), chr(65533))
               FOR piece IN regexp_extract_all(raw, '{_WELL_FORMED}|{_ILL_FORMED}')], ''), '')
           END AS notes,
           NOT coalesce(regexp_full_match(raw, '(?:{_WELL_FORMED})*'), true) AS was_repaired
    FROM (SELECT line_id, hex(notes) AS raw FROM person_raw)"""

REPAIR_TEXT_OTHER_CHARSET = f"""
    SELECT line_id,
           array_to_string([if(b BETWEEN 128 AND 159, '{_WINDOWS_1252}'[b - 127], chr(b))
                            FOR b IN bytes], '') AS notes,
           len([b FOR b IN bytes IF b IN (129, 141, 143, 144, 157)])::INT AS n_replaced
    FROM (SELECT line_id, [('0x' || h)::INT FOR h IN regexp_extract_all(hex(notes), '..')] AS bytes
          FROM person_raw
          WHERE line_id IN (SELECT line_id FROM ({REPAIR_TEXT}) WHERE was_repaired))"""


def _truncate_notes_sql(notes_sql: str) -> str:
    """Build a query that truncates ``notes`` to ``byte_width`` bytes, one character at a time."""
    return f"""
        WITH RECURSIVE steps AS (
            SELECT line_id, byte_width, notes AS fitted, false AS was_shortened FROM ({notes_sql})
            UNION ALL
            SELECT line_id, byte_width,
                   CASE WHEN contains(fitted, chr(65533))
                        THEN regexp_replace(fitted, '(?s)(.*)' || chr(65533), '\\1')
                        ELSE nullif(left(fitted, -1), '') END,
                   true
            FROM steps WHERE strlen(fitted) > byte_width)
        SELECT * FROM steps WHERE fitted IS NULL OR strlen(fitted) <= byte_width"""


FIT_TEXT_TO_BYTES = _truncate_notes_sql(
    f"SELECT *, unnest([2, 40]) AS byte_width FROM ({REPAIR_TEXT})"
)

# Every raw row with its cast values and a failure flag for each cast.
VALIDATED_LINES = r"""
    SELECT *,
           CASE WHEN regexp_full_match(birth_date, ' *\d{4}-\d\d-\d\d *')
                 AND NOT contains(birth_date, '0000-')
                THEN try_cast(birth_date AS DATE) END AS born,
           CASE WHEN regexp_full_match(credit_limit, ' *-?\d{1,12}(\.\d\d?)? *')
                THEN trim(credit_limit)::DECIMAL(14, 2) END AS credit,
           birth_date IS NOT NULL AND born IS NULL AS bad_birth_date,
           credit_limit IS NOT NULL AND credit IS NULL AS bad_credit_limit,
           bad_birth_date OR bad_credit_limit AS is_bad
    FROM person_raw"""

REJECT_BAD_ROWS = f"""
    SELECT line_id, batch_id, birth_date, credit_limit, bad_birth_date, bad_credit_limit,
           count(*) OVER (PARTITION BY batch_id) AS batch_rejects,
           batch_rejects >= 10 AS batch_failed
    FROM ({VALIDATED_LINES}) WHERE is_bad"""

_REPAIRED_NOTES = _truncate_notes_sql(
    f"SELECT *, 80 AS byte_width FROM ({REPAIR_TEXT}) WHERE was_repaired"
)
SYNC_VALIDATED_LOAD = f"""
    SELECT line_id, batch_id, person_id, born AS birth_date, credit AS credit_limit,
           if(was_repaired, fitted, decoded.notes) AS notes
    FROM ({VALIDATED_LINES})
    JOIN ({REPAIR_TEXT}) decoded USING (line_id)
    LEFT JOIN ({_REPAIRED_NOTES}) USING (line_id)
    WHERE NOT is_bad
      AND batch_id NOT IN (SELECT batch_id FROM ({REJECT_BAD_ROWS}) WHERE batch_failed)"""

# Notes that are not valid UTF-8, decoded as windows-1252 and truncated to 80 bytes.
RECOVERED_NOTES = _truncate_notes_sql(
    f"SELECT *, 80 AS byte_width FROM ({REPAIR_TEXT_OTHER_CHARSET})"
)

MERGE_KEY_VIOLATIONS = """
    SELECT batch_id, person_id, if(person_id IS NULL, 'null_key', 'repeated_key') AS violation,
           count(*) AS n_rows, min(line_id) AS first_line_id
    FROM person_raw GROUP BY batch_id, person_id HAVING person_id IS NULL OR n_rows > 1"""

ALIGN_TO_TARGET = """
    SELECT * EXCLUDE (tier) FROM dw_person WHERE false UNION ALL BY NAME SELECT * FROM person"""
