SELECT siteid, sitename, siteurl, "delete", createtime, creator, dn FROM base_websites
