"""Column-level cleansing rules of the silver layer.

Every rule is a pure function from Columns to a Column built only from
Spark's built-in expressions, so it runs inside whole-stage code generation
and needs no Python at execution time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

NOT_AVAILABLE = "N/A"

# Code -> label tables of the CRM and ERP extracts (codes after trimming
# spaces and upper-casing).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes standardized by the location rule, and the label of a blank.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
COUNTRY_BLANK = "n/a"

# Oldest birth date accepted by the demographics rule.
EARLIEST_BIRTH_DATE = "1924-12-31"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(col_of(c))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a code to its label after trimming spaces and upper-casing.

    Codes missing from the mapping, and NULL, give ``default``.
    """
    code = F.upper(trim_spaces(c))
    out = None
    for key, label in mapping.items():
        out = F.when(code == key, F.lit(label)) if out is None else out.when(code == key, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def decode_marital(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER)


def decode_erp_gender(c: Column | str) -> Column:
    return decode(c, ERP_GENDER)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE)


def standardize_country(c: Column | str) -> Column:
    """Country codes to names, tested on the trimmed value, case-sensitive.

    A blank or NULL country becomes ``n/a``; any other value passes through
    exactly as stored, outer spaces included.
    """
    c = col_of(c)
    t = trim_spaces(c)
    out = F.when(c.isNull() | (t == ""), F.lit(COUNTRY_BLANK))
    for code, name in COUNTRY_CODES.items():
        out = out.when(t == code, F.lit(name))
    return out.otherwise(c)


def category_id(prd_key: Column | str) -> Column:
    """Characters 1-5 of the product key with '-' replaced by '_'."""
    return F.replace(F.substring(col_of(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(prd_key: Column | str) -> Column:
    """The product key from character 7 on; empty when the key is shorter."""
    return F.substring(col_of(prd_key), 7, 2147483647)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = col_of(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2147483647)).otherwise(c)


def remove_char(c: Column | str, ch: str) -> Column:
    return F.replace(col_of(c), F.lit(ch), F.lit(""))


def parse_int_date(name: str, strict: bool = True) -> Column:
    """The integer column ``name``, written yyyymmdd, as a date.

    NULL, 0 and values whose decimal text is not 8 characters long give NULL.
    An 8-character value that is no calendar date fails the query when
    ``strict``; otherwise it gives NULL. The text is cast as an ISO date, which
    needs little generated code: larger methods, as one for all columns of a
    sales line, are not compiled by default and run several times slower.
    """
    text = F.col(name).cast("string")
    date = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2)).try_cast("date")
    bad = F.raise_error(F.concat(F.lit("not a calendar date: "), text)).cast("date")
    return F.when(F.length(text) == 8, F.coalesce(date, bad) if strict else date)


def bound_date(c: Column | str, earliest: Column | str, latest: Column) -> Column:
    """The date when it lies within [earliest, latest], else NULL."""
    c = col_of(c)
    lo = F.lit(earliest).cast("date") if isinstance(earliest, str) else earliest
    return F.when((c >= lo) & (c <= latest), c)


def repair_sales_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Recompute the line amount when it is missing, not positive or inconsistent.

    The amount becomes |quantity| * |price| when it is NULL, <= 0, or differs
    exactly from quantity * |price|. An unknown comparison (NULL price or
    quantity) keeps a positive amount.
    """
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    bad = s.isNull() | (s <= 0) | (s != q * F.abs(p))
    return F.when(bad, F.abs(q) * F.abs(p)).otherwise(s)


def derive_unit_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Use the raw amount / quantity when the price is missing or not positive."""
    s, q, p = col_of(sales), col_of(qty), col_of(price)
    derived = s / F.nullif(q, F.lit(0)).cast("double")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """The sum of amounts as a double, which doesn't depend on the order of rows.

    Doubles add up differently in another order, so equal sums could get
    different ranks. Amounts are summed exactly instead, to four decimal places.
    """
    total = F.sum(col_of(amount).cast("decimal(28,4)"))
    return (total if window is None else total.over(window)).cast("double")


def prefer_source(primary: Column | str, fallback: Column | str, na: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``na``; then the fallback; then ``na``."""
    return F.coalesce(F.nullif(col_of(primary), F.lit(na)), col_of(fallback), F.lit(na))


# Code points with the Unicode White_Space property.
WHITE_SPACE_CODE_POINTS = (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x0020, 0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, ...)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def is_padded(c: Column | str) -> Column:
    """True when a text begins or ends with a Unicode white-space character."""
    return col_of(c) != strip_white_space(c)


def is_blank(c: Column | str) -> Column:
    """True when a text is empty or only Unicode white space."""
    return strip_white_space(c) == ""
