SELECT record_id AS Id, owner_id AS Rep__c, from_date AS FromDate__c, to_date AS ToDate__c,
    report_date AS ReportDate__c, from_stage AS FromStage__c, to_stage AS ToStage__c,
    ratio_text AS ConversionRate__c, CAST(numerator AS TEXT) AS Numerator__c,
    CAST(denominator AS TEXT) AS Denominator__c, 'Conversion_Rate__c' AS type
FROM figures WHERE numerator IS NOT NULL AND denominator IS NOT NULL
