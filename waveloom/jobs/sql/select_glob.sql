-- The id and the columns that match shell patterns, in pattern order.
SELECT hhidpn, r10mstat, r11mstat, r12mstat, r13mstat, if(isnan(h1itot), NULL, h1itot) AS h1itot,
       if(isnan(h2itot), NULL, h2itot) AS h2itot, if(isnan(h3itot), NULL, h3itot) AS h3itot
FROM wide_core
