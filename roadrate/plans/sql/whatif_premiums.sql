SELECT driver_id, excess_cut, night_cut, adverse_cut,
    600 * (1 + least(greatest(
        0.8 * risk_probability + 0.4 * pct_excess_speed + 0.2 * night_frac + 0.2 * adverse_frac, 0), 0.5))
        AS predicted_premium,
    600 * (1 + least(greatest(0.8 * risk_probability + 0.4 * pct_excess_speed * (1 - excess_cut / 100)
        + 0.2 * night_frac * (1 - night_cut / 100) + 0.2 * adverse_frac * (1 - adverse_cut / 100), 0), 0.5))
        AS simulated_premium
FROM dashboard_run, unnest([0, 10, 50]) e(excess_cut), unnest([0, 50]) n(night_cut), unnest([0, 50]) a(adverse_cut)
