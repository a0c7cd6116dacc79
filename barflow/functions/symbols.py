"""Instrument ids: ``EXCHANGE:SYMBOL`` and ``EXCHANGE:ROOT<n>!``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A continuous futures id: the root (already exchange-qualified) and n.
CONTINUOUS_PATTERN = r"^(.+?)([0-9]+)!$"


def exchange_of(symbol: Column) -> Column:
    """The part of a qualified symbol before the first ':'."""
    return F.substring_index(symbol, ":", 1)


def qualify_symbol(symbol: Column, exchange: Column, contract: Column,
                   contract_type: T.DataType | None = None) -> Column:
    """The exchange-qualified instrument id of a request.

    A symbol that already holds ':' is kept as is, ignoring exchange and
    contract. Otherwise ``EX:SYM`` without a contract and ``EX:SYM<n>!`` with
    one (0 gives ``SYM0!``); a null exchange gives null. Text is joined as is.
    A contract given as text must be an integer, else the query fails.
    """
    if contract_type is not None and not isinstance(
            contract_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        number = contract.cast("string")
        valid = number.rlike(r"^-?[0-9]+$")
        contract = F.when(contract.isNull(), F.lit(None).cast("long")).when(
            valid, number.cast("long")).otherwise(
            F.raise_error(F.concat(F.lit("not a valid contract: "), number)).cast("long"))
    with_contract = F.concat(exchange, F.lit(":"), symbol, contract.cast("string"), F.lit("!"))
    plain = F.concat(exchange, F.lit(":"), symbol)
    return (F.when(symbol.contains(":"), symbol)
            .when(exchange.isNull(), F.lit(None).cast("string"))
            .when(contract.isNull(), plain)
            .otherwise(with_contract))
