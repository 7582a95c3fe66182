SELECT * FROM {{operators.activity}}
WHERE abs(epoch_us(time) - epoch_us(loaded_at)) <= 192 * 3600000000
