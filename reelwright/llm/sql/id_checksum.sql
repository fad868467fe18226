-- The CRC-32 of the digits of `doc_id`, one bit at a time.
SELECT xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
    4294967295
))
