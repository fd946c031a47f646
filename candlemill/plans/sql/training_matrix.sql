-- Complete model inputs with their label and split.
SELECT
    id, symbol, trade_date, horizon,
    CASE WHEN year(trade_date) < 2021 THEN 'unused' WHEN year(trade_date) < 2024 THEN 'train' ELSE 'eval' END AS split,
    CASE horizon
        WHEN 'short' THEN [
            close_price, volume, sma_3, sma_5, sma_10, ema_3, ema_5, ema_10, macd_short, signal_short,
            momentum_1, momentum_3, volatility_3, volatility_5, rsi_3, rsi_7
        ]
        WHEN 'medium' THEN [
            close_price, volume, sma_10, sma_20, sma_50, ema_10, ema_26, macd_medium, signal_medium,
            momentum_5, momentum_10, volatility_10, volatility_20, rsi_14
        ]
        ELSE [
            close_price, volume, sma_20, sma_50, sma_100, ema_26, ema_50, macd_long, signal_long,
            momentum_20, momentum_50, volatility_50, volatility_100, rsi_28
        ]
    END AS features,
    outperformed
FROM ${indicator_panel}
JOIN ${outperform_labels} USING (id, symbol, trade_date)
WHERE list_count(features) = len(features)
