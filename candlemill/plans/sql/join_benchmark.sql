-- Stock closes beside the benchmark's.
SELECT id, symbol, trade_date, close_price, spy_close FROM ${stocks_with_benchmark}
