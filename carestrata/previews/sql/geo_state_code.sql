SELECT delivered[2] AS bene_geo_lvl, delivered[3] AS bene_geo_desc, state_code FROM clean_medicare
