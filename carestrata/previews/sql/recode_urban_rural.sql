SELECT delivered[1] AS prvdr_num, delivered[9] AS cbsa_urbn_rrl_ind, cbsa_urban_rural_ind_std FROM clean_provider
