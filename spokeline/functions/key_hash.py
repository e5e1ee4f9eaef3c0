"""Compute the partition that Kafka's default partitioner assigns to a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed and multiplier of Kafka's 32-bit MurmurHash2.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Return the MurmurHash2 of the key's UTF-8 bytes, with the sign bit cleared, modulo `num_partitions`."""
    key_bytes = key.cast("binary")
    num_bytes = F.length(key_bytes)

    def mix_block(state: Column, offset: Column) -> Column:
        block = sum(_byte_at(key_bytes, offset + i) * 256**i for i in range(4))
        full_block_hash = _multiply_uint32(state).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(block), 24))
        )
        return (
            F.when(offset + 4 <= num_bytes, full_block_hash)
            .when(offset < num_bytes, _multiply_uint32(state.bitwiseXOR(block)))
            .otherwise(state)
        )

    block_offsets = F.sequence(F.lit(0), num_bytes, F.lit(4))
    key_hash = F.aggregate(
        block_offsets,
        num_bytes.cast("long").bitwiseXOR(_SEED),
        mix_block,
        lambda state: _xor_shift(_multiply_uint32(_xor_shift(state, 13)), 15),
    )
    return key_hash.bitwiseAND(0x7FFFFFFF) % num_partitions


def _byte_at(data: Column, offset: Column) -> Column:
    """Return the byte at a zero-based offset, or 0 if the offset is past the end."""
    return F.conv(
        F.lpad(F.hex(F.substr(data, offset + 1, F.lit(1))), 2, "0"), 16, 10
    ).cast("long")


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))
