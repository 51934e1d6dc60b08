-- The latest quotes of every month that ends after :cutoff; a date quoted twice gives two rows.
SELECT
    last_day(Date) AS qrm_month_end,
    Date AS qrm_last_business_day,
    Prev_Date AS qrm_prev_date,
    GN30_20_Price AS qrm_GN30_20_px_eom,
    GN30_25_Price AS qrm_GN30_25_px_eom,
    GN30_30_Price AS qrm_GN30_30_px_eom,
    GN30_35_Price AS qrm_GN30_35_px_eom,
    GN30_40_Price AS qrm_GN30_40_px_eom,
    GN30_45_Price AS qrm_GN30_45_px_eom,
    GN30_50_Price AS qrm_GN30_50_px_eom,
    GN30_55_Price AS qrm_GN30_55_px_eom,
    GN30_60_Price AS qrm_GN30_60_px_eom,
    GN30_65_Price AS qrm_GN30_65_px_eom,
    GN30_70_Price AS qrm_GN30_70_px_eom,
    UST_10Y AS qrm_UST_10Y_px_eom,
    PMMS30 AS qrm_PMMS_px_eom,
    date_format(Date, 'yyyyMM') AS meperiod_qrm_market
FROM (
    SELECT *, rank() OVER (PARTITION BY trunc(Date, 'MM') ORDER BY Date DESC) AS days_back
    FROM hist_market
)
WHERE days_back = 1 AND last_day(Date) > CAST(:cutoff AS DATE)
ORDER BY qrm_month_end
