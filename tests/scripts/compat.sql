COMMENT ON SCHEMA sales.crm IS "";
ALTER SCHEMA sales.crm SET TAGS ('core')
ALTER CATALOG sales SET TAGS ('gold','emea');
COMMENT ON CATALOG sales IS 'Sales data';
ALTER CATALOG sales SET TAGS ('Certified');
ALTER CATALOG sales SET TAGS ('classifications' = 'Bank Account (IBAN)');
ALTER SCHEMA sales.crm SET TAGS ('Promoted');
ALTER SCHEMA sales.crm SET TAGS ('classifications' = '')
ALTER TABLE sales.crm.customer SET TAGS ('pii');
ALTER TABLE sales.crm.customer SET TAGS ('Promoted');
ALTER TABLE sales.crm.customer SET TAGS ('classifications' = 'Pilot\'s License, Email Address');
COMMENT ON TABLE sales.crm.customer IS "One row per customer &amp; site";
ALTER TABLE sales.crm.customer ALTER COLUMN email SET TAGS ('Certified');
ALTER TABLE sales.crm.customer ALTER COLUMN  email SET TAGS ('classifications' = 'Email Address');
ALTER TABLE sales.crm.customer ALTER COLUMN tier SET TAGS ('Certified');
ALTER TABLE sales.crm.customer ALTER COLUMN  tier SET TAGS ('classifications' = '');
ALTER TABLE sales.crm.customer ALTER COLUMN email COMMENT 'Contact address';
