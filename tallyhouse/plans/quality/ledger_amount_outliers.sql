WITH centred AS (
    SELECT *, median(valor::DECIMAL(18,4)) OVER (PARTITION BY conta) AS centre FROM booked
    QUALIFY count(*) OVER (PARTITION BY conta) >= 20
),
measured AS (
    SELECT *, median(abs(valor - centre)) OVER (PARTITION BY conta) AS spread FROM centred
)
SELECT arquivo, linha, conta, valor, centre::DOUBLE AS median_amount,
    spread::DOUBLE AS median_deviation, (valor - centre)::DOUBLE / spread AS score
FROM measured WHERE spread > 0 AND abs(valor - centre) > 10 * spread
