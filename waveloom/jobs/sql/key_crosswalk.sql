-- Each numeric id with its person key, and the hhid and pn under which the archive files that person.
SELECT hhidpn AS numeric_id, printf('%09d', hhidpn) AS hhidpn, printf('%06d', wide_core.hhidpn // 1000) AS hhid,
       printf('%03d', wide_core.hhidpn % 1000) AS pn
FROM wide_core
