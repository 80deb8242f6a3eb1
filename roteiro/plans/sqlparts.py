"""DuckDB expression templates used by the reference SQL that tests compare jobs against.

The reference SQL states what a job returns in a second engine; these helpers spell the
shared text rules (title case, money, day-first dates) once.
"""

from __future__ import annotations

_CASED = r"\p{Ll}\p{Lu}\p{Lt}"


def title(c: str) -> str:
    """Title case: each run of cased letters upper-cased first, the rest lower-cased."""
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '[{_CASED}]+|[^{_CASED}]+'), "
            f"lambda w: replace(upper(w[1]), 'ẞ', 'Ss') || lower(w[2:])), '')")


def money(c: str) -> str:
    """Money text with a decimal comma as DECIMAL(18,2), else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+(,[0-9]{{1,2}})?') "
            f"THEN TRY_CAST(replace({c}, ',', '.') AS DECIMAL(18,2)) END)")


def date(c: str) -> str:
    """Exactly dd/MM/yyyy naming a real day, as DATE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)")


def city(c: str) -> str:
    return title(f"trim({c})")


def state(c: str) -> str:
    return f"upper(trim({c}))"


def latest_trips(columns: str = "*") -> str:
    """Latest delivered version of each trip (file time, then path, then line)."""
    return f"""(SELECT {columns} FROM (
        SELECT v.*, row_number() OVER (
            PARTITION BY v.id_viagem, v.numero_da_proposta
            ORDER BY a.modificado_em DESC, v.arquivo DESC, v.linha DESC) AS _rn
        FROM viagem v LEFT JOIN arquivos a ON a.caminho = v.arquivo) WHERE _rn = 1)"""
