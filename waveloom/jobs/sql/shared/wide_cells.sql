-- Every cell of both wide tables as text, with NaN as null.
SELECT source, hhidpn, variable, TRY_CAST(regexp_extract(variable, '\d\d?') AS INT) AS wave,
       regexp_replace(variable, '\d', '', 'g') AS feature,
       if(variable <> 'racohort' AND boxed[1] IN ('nan', '-nan'), NULL, boxed[1]) AS value
FROM (
    FROM (SELECT 'core' AS source, hhidpn, [COLUMNS(* EXCLUDE (hhidpn))::VARCHAR] AS '\0' FROM wide_core)
    UNPIVOT (boxed FOR variable IN (COLUMNS(* EXCLUDE (source, hhidpn))))
    UNION ALL
    FROM (SELECT 'mail' AS source, hhidpn, [COLUMNS(* EXCLUDE (hhidpn))::VARCHAR] AS '\0' FROM wide_mail)
    UNPIVOT (boxed FOR variable IN (COLUMNS(* EXCLUDE (source, hhidpn))))
)
