"""Validation and normalization of email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from veilframe.functions.text import ascii_lower, trim_whitespace

# Stored in place of the provider when an address is malformed.
MALFORMED_EMAIL = "****@****"

MIN_PHONE_DIGITS = 7


def is_email(email: Column) -> Column:
    """Check whether the string contains exactly one @. False for null input."""
    before_second_at = substring_index(email, "@", 2)
    return email.isNotNull() & email.contains("@") & (before_second_at == email)


def domain_or_null(email: Column) -> Column:
    """Return the email domain without normalizing it, or null for a malformed address."""
    return when(is_email(email), substring_index(email, "@", -1))


def email_provider(email: Column) -> Column:
    """Return the email domain, or ``MALFORMED_EMAIL`` for a null or malformed address."""
    return coalesce(domain_or_null(email), lit(MALFORMED_EMAIL))


def has_mailbox(email: Column) -> Column:
    """Check for exactly one @ with a non-blank local part and domain. False for null input."""
    trimmed = trim_whitespace(email)
    return is_email(email) & ~trimmed.startswith("@") & ~trimmed.endswith("@")


def mailbox(email: Column) -> Column:
    """Return the address trimmed and lowercased for identity matching, or null if it is invalid."""
    return when(has_mailbox(email), ascii_lower(trim_whitespace(email)))


def phone_number(phone: Column) -> Column:
    """Normalize a phone number to digits only, or return null if it has too few digits."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
