WITH loans AS (
    FROM rl_current WHERE imm_norm IS NOT NULL AND date_debut_rl <= date_fin_rl
), starts AS (
    SELECT DISTINCT imm_norm, date_debut_rl AS spell_start
    FROM loans a
    ANTI JOIN loans b ON a.imm_norm = b.imm_norm AND b.date_debut_rl < a.date_debut_rl AND b.date_fin_rl >= a.date_debut_rl
)
SELECT l.imm_norm, spell_start, max(date_fin_rl) AS spell_end, (spell_end - spell_start)::INT AS days,
       count(*) AS n_loans, @sum(nbr_jours_rl) AS stated_days
FROM loans l ASOF JOIN starts s ON l.imm_norm = s.imm_norm AND date_debut_rl >= spell_start
GROUP BY l.imm_norm, spell_start
