SELECT adid, adname, dn FROM base_ads
