"""A small table of bits that tells which keys a set may hold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyBits:
    """Marks the keys of a set, to leave other rows out of a join before they are shuffled.

    It never misses a key, and takes few others for one as long as the keys are far fewer than the
    table's million bits; a join has to follow. Its size is fixed, however many keys there are. With
    more keys it lets more rows pass, and the join alone decides.
    """

    WORDS = 1 << 14

    def __init__(self, keys: DataFrame, column: str):
        word, bit = self._place(F.col(column))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        rows = (keys.select(word.alias("word"), one.alias("bits"))
                .groupBy("word").agg(F.bit_or("bits").alias("bits")).collect())
        words = [0] * self.WORDS
        for row in rows:
            words[row.word] = row.bits
        self.words = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")

    def _place(self, key: Column) -> tuple[Column, Column]:
        number = F.xxhash64(key)
        return (F.shiftright(number, 6).bitwiseAND(F.lit(self.WORDS - 1)).cast("int"),
                number.bitwiseAND(F.lit(63)).cast("int"))

    def may_hold(self, key: Column) -> Column:
        """Whether the key's bit is set; never null."""
        word, bit = self._place(key)
        return F.getbit(F.get(self.words, word), bit) == 1
